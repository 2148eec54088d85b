"""Scoring jobs: pair population points with current stops and score them.

Points are merged by exact triple first (``m`` copies), then paired through
the grid with a size-checked broadcast of the stop copies. The rank window
and the per-point aggregate run on the partitioning of the point merge, so
the flagship score needs a single shuffle of the points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.config import BAND_EDGES_M, NEAREST_K
from transitreach.operators import spatial as sp
from transitreach.operators.blocks import scoring_pairs, stops_in_reach
from transitreach.operators.nearest import nearest_candidates
from transitreach.operators.ordered import sequence_rows
from transitreach.operators.records import extract_stops
from transitreach.operators.scoring import k_nearest, preview, score_by_service, score_points, score_report
from transitreach.operators.snapshots import post_states, snapshot_index
from transitreach.operators.stats import approx_quantiles, histogram
from transitreach.operators.tiles import counted_stops, people_around
from transitreach.plans.common import points, records, scoring_stops, written_json, written_parquet
from transitreach.sources.files import SCORE_SCHEMA
from transitreach.sources.tables import read_table
from transitreach.sources.workspace import write_and_read


# Finest search cells: small when only the nearest stops matter, and about
# 2 km wide at the city's latitude when every stop within 2 km is needed.
NEAREST_SEARCH_CELL_DEG = 0.01
RADIUS_SEARCH_CELL_DEG = 0.03


def score(points_df: DataFrame, stops: DataFrame, ring: int = 0, stored: bool = False) -> DataFrame:
    """Scored points: stops paired within ``ring`` grid cells of the point's own cell.

    Merged points are taken as they are, and not written again if they are ``stored`` in a table.
    """
    merged = points_df if "pk" in points_df.columns else sp.distinct_points(points_df)
    return score_report(score_points(scoring_pairs(merged, stops, ring, stored=stored)))


def score_exact(points_df: DataFrame, stops: DataFrame) -> DataFrame:
    """Scored points with every stop considered: exact bands and exact nearest mean."""
    pairs = nearest_candidates(
        sp.distinct_points(points_df), stops, k=NEAREST_K, radius_m=BAND_EDGES_M[-1],
        base_cell_deg=RADIUS_SEARCH_CELL_DEG, edges=BAND_EDGES_M,
    )
    return score_report(score_points(pairs))


def run_scoring_job(spark: SparkSession, data_dir: str, ring: int = 0, out_path: str | None = None) -> DataFrame:
    """Score the population points and write the scores as JSON Lines in one part file."""
    scores = score(points(spark, data_dir), scoring_stops(records(spark, data_dir)), ring)
    return written_json(scores, f"scores-ring{ring}", SCORE_SCHEMA, single=True, path=out_path)


def accessibility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each inhabited point by the stops in its own grid cell (the original job's pairing)."""
    return run_scoring_job(spark, data_dir, ring=0)


def accessibility_score_ring1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by the stops in its own cell and the eight cells around it."""
    return run_scoring_job(spark, data_dir, ring=1)


def accessibility_score_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point against every stop, whatever its cell."""
    return score_exact(points(spark, data_dir), scoring_stops(records(spark, data_dir)))


def service_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by how often the stops of its cell are served on a workday.

    A stop without a departure counts nothing, but its points keep their row.
    """
    departures = (
        read_table(spark, data_dir, "stop_calls")
        .where((F.col("day_type") == "workday") & F.col("departs_s").isNotNull())
        .groupBy("stop_group", "post")
        .agg(F.count(F.lit(1)).alias("service"))
    )
    stops = scoring_stops(records(spark, data_dir)).join(departures, on=["stop_group", "post"], how="left")
    pairs = scoring_pairs(
        sp.distinct_points(points(spark, data_dir)), stops.fillna(0, "service"), k=1, weight="service"
    )
    return score_by_service(pairs)


def point_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs of the scoring job with their distance; a repeated point row repeats its pairs."""
    valid = sp.valid_points(points(spark, data_dir))
    pairs = sp.cell_pairs(valid, scoring_stops(records(spark, data_dir)), ring=0)
    return pairs.select(
        "population", "longitude", "latitude", "stop_group", "post",
        "bus_stop_longitude", "bus_stop_latitude", "distance",
    )


def _nearest(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    pts = sp.distinct_points(points(spark, data_dir))
    pairs = nearest_candidates(
        pts, scoring_stops(records(spark, data_dir)), k=k, base_cell_deg=NEAREST_SEARCH_CELL_DEG
    )
    return pts, k_nearest(pairs, k)


def k_nearest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest current stops of every distinct point, over all stops."""
    _, top = _nearest(spark, data_dir, NEAREST_K)
    return top.select(
        "population", "longitude", "latitude", F.col("rank").cast("int").alias("rank"), "stop_group", "post",
        F.col("bus_stop_longitude").alias("stop_longitude"), F.col("bus_stop_latitude").alias("stop_latitude"),
        "distance",
    )


def _nearest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, top = _nearest(spark, data_dir, 1)
    if scoring_stops(records(spark, data_dir)).isEmpty():
        return pts.withColumn("nearest_m", F.lit(None).cast("double"))
    # With any stop at all, every point has a nearest one.
    return top.select(*pts.columns, F.col("distance").alias("nearest_m"))


def nearest_stop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every distinct point to its nearest current stop (null without stops)."""
    return _nearest_distance(spark, data_dir).select("population", "longitude", "latitude", "nearest_m")


COVERAGE_BANDS = ("under_100", "100_1000", "1000_2000", "2000_plus", "no_stop")


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population by the distance band of its nearest stop; all five bands appear."""
    d = F.col("nearest_m")
    band = (
        F.when(d.isNull(), "no_stop")
        .when(d < 100, "under_100")
        .when(d < 1000, "100_1000")
        .when(d < 2000, "1000_2000")
        .otherwise("2000_plus")
    )
    per = _nearest_distance(spark, data_dir).groupBy(band.alias("band")).agg(
        F.sum("m").alias("points"), F.sum(F.col("population").cast("bigint") * F.col("m")).alias("population")
    )
    bands = spark.createDataFrame([(b,) for b in COVERAGE_BANDS], "band string")
    return bands.join(per, on="band", how="left").select(
        "band",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("population", F.lit(0)).cast("bigint").alias("population"),
    )


# A point is underserved when no current stop lies closer than this (metres):
# the edge of the walking band of the score.
UNDERSERVED_M = 1000.0


def underserved_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-grid cells ranked by the people who live 1,000 m or more from their nearest current stop.

    A point counts as underserved when its exact nearest stop is at least
    ``UNDERSERVED_M`` away, or when there is no stop at all. Per cell: all
    points and people, the underserved ones, their share and the largest
    nearest-stop distance. Only cells with an underserved point appear,
    numbered 1.. by underserved population (then cell) so that the first
    rows are where a new stop reaches the most people. The numbering is a
    range-partitioned sequence, not a single-partition window.
    """
    near = sp.assign_grid(_nearest_distance(spark, data_dir))
    people = F.col("population").cast("bigint") * F.col("m")
    far = F.col("nearest_m").isNull() | (F.col("nearest_m") >= F.lit(UNDERSERVED_M))
    cells = (
        near.groupBy("x", "y")
        .agg(
            F.sum("m").alias("points"),
            F.sum(people).alias("population"),
            F.sum(F.when(far, F.col("m"))).alias("underserved_points"),
            F.sum(F.when(far, people)).alias("underserved_population"),
            F.max("nearest_m").alias("farthest_m"),
        )
        .where(F.col("underserved_points") > 0)
        .withColumn("_order", -F.col("underserved_population"))
    )
    ranked = sequence_rows(cells, order_by=["_order", "x", "y"], seq_col="rank")
    return ranked.select(
        F.col("rank").cast("bigint").alias("rank"), "x", "y",
        F.col("points").cast("bigint").alias("points"),
        F.col("population").cast("bigint").alias("population"),
        F.col("underserved_points").cast("bigint").alias("underserved_points"),
        F.col("underserved_population").cast("bigint").alias("underserved_population"),
        F.try_divide(F.col("underserved_population").cast("double"), F.col("population").cast("double"))
        .alias("underserved_share"),
        "farthest_m",
    )


def stop_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population living within 100, 1,000 and 2,000 metres of each current stop."""
    stops = scoring_stops(records(spark, data_dir))
    pts = sp.distinct_points(points(spark, data_dir))
    radii = BAND_EDGES_M[1:]
    around = people_around(*stops_in_reach(pts, sp.stop_side(stops), 0, radii[-1]), radii)
    per_stop = around.select(
        "stop_group", "post", *[F.get("people", F.lit(i)).alias(f"pop_{int(r)}") for i, r in enumerate(radii)],
        F.get("points", F.lit(1)).alias("points_1000"),
    )
    return stops.select("stop_group", "post").join(per_stop, on=["stop_group", "post"], how="left").select(
        "stop_group", "post",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pop_100", "pop_1000", "pop_2000", "points_1000")],
    )


def point_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows that cannot be scored, with the reason; written as a table."""
    pts = points(spark, data_dir)
    bad = pts.where(
        F.col("population").isNull() | ~sp.is_finite("longitude") | ~sp.is_finite("latitude")
    ).select(
        "population", "longitude", "latitude",
        F.when(F.col("population").isNull(), "null_population").otherwise("bad_coordinates").alias("reason"),
    )
    return written_parquet(bad, "point-quarantine")


def repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points that occur more than once, whose stop counts the score multiplies."""
    return (
        sp.distinct_points(points(spark, data_dir))
        .where(F.col("m") >= 2)
        .select("population", "longitude", "latitude", F.col("m").alias("copies"))
    )


def cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per join-grid cell: point rows, population, stops and candidate pairs for both rings."""
    pts = sp.assign_grid(sp.valid_points(points(spark, data_dir)))
    stops = sp.assign_grid(scoring_stops(records(spark, data_dir)))
    p = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("point_rows"), F.sum(F.col("population").cast("bigint")).alias("population")
    )
    s = stops.where(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("stops")
    )
    near = sp.spread_over_ring(s, 1).groupBy("x", "y").agg(F.sum("stops").alias("near_stops"))
    cells = p.join(s, on=["x", "y"], how="full_outer").join(near, on=["x", "y"], how="left")
    rows = F.coalesce("point_rows", F.lit(0))
    return cells.select(
        "x", "y",
        rows.cast("bigint").alias("point_rows"),
        F.coalesce("population", F.lit(0)).cast("bigint").alias("population"),
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        (rows * F.coalesce("stops", F.lit(0))).cast("bigint").alias("pairs_ring0"),
        (rows * F.coalesce("near_stops", F.lit(0))).cast("bigint").alias("pairs_ring1"),
    )


def point_cell_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells within one cell of an inhabited cell: the search area the original job built."""
    cells = sp.occupied_cells(sp.assign_grid(sp.valid_points(points(spark, data_dir))))
    return sp.neighbour_cells(cells, ring=1)


def ring_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's score under own-cell pairing next to its nine-cell score.

    Points are merged, and current stops derived, once for both.
    """
    pts = write_and_read(sp.distinct_points(points(spark, data_dir)), "merged-points")
    stops = write_and_read(scoring_stops(records(spark, data_dir)), "current-stops")
    keys = ["population", "longitude", "latitude"]
    r0 = score(pts, stops, 0, stored=True).select(*keys, F.col("score").alias("score_ring0"), F.col("avg_3_distances").alias("avg3_ring0"), F.lit(True).alias("_r0"))
    r1 = score(pts, stops, 1, stored=True).select(*keys, F.col("score").alias("score_ring1"), F.col("avg_3_distances").alias("avg3_ring1"), F.lit(True).alias("_r1"))
    both = r0.join(r1, on=keys, how="full_outer")
    changed = F.col("_r0").isNull() | F.col("_r1").isNull() | ~F.col("score_ring0").eqNullSafe(F.col("score_ring1"))
    return both.select(*keys, "score_ring0", "score_ring1", "avg3_ring0", "avg3_ring1", changed.alias("changed"))


def score_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores summarised per join-grid cell."""
    scores = sp.assign_grid(score(points(spark, data_dir), scoring_stops(records(spark, data_dir)), 0))
    return scores.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("scored_points"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.avg("score").alias("mean_score"),
        F.avg("avg_3_distances").alias("mean_avg_3"),
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(points(spark, data_dir), scoring_stops(records(spark, data_dir)), 0)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of the scores, with log counts."""
    return histogram(_scores(spark, data_dir), "score", 10)


def avg_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of the mean distance to the three nearest stops."""
    return histogram(_scores(spark, data_dir), "avg_3_distances", 10)


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-served points in a fixed order."""
    return preview(_scores(spark, data_dir), 20)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the score."""
    return approx_quantiles(_scores(spark, data_dir), "score", [i / 10 for i in range(1, 10)])


def nearest_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the distance to the nearest stop."""
    return approx_quantiles(_nearest_distance(spark, data_dir), "nearest_m", [0.25, 0.5, 0.75, 0.9, 0.99])


def snapshot_stops(recs: DataFrame) -> DataFrame:
    """Every snapshot's stop network: per snapshot and post, its first-landed row."""
    return post_states(extract_stops(recs)).select("snapshot_at", "stop_group", "post", "longitude", "latitude")


def _point_scores_by_snapshot(pts: DataFrame, stops: DataFrame, snaps: DataFrame) -> DataFrame:
    """The merged points with their own-cell ``scores``, a list with one ``scored, score`` per snapshot of ``snaps``.

    ``scored`` is false where the snapshot has no stop in the point's cell. Posts that share a position, in one or
    in several snapshots, are compared with the points once.
    """
    n = snaps.count()
    placed = write_and_read(sp.assign_grid(pts), "points-in-cells")
    cells = F.col("x").isNotNull() & F.col("y").isNotNull()
    _, own = sp.cell_sides(pts, stops.join(snaps, on="snapshot_at"))
    networks = own.groupBy("x", "y", "bus_stop_longitude", "bus_stop_latitude").agg(
        F.array(*[F.count_if(F.col("idx") == i + 1) for i in range(n)]).alias("posts")
    )
    counted = counted_stops(placed.where(cells), networks, (*BAND_EDGES_M, math.inf), 0, "posts", alone=n)

    def at(i: Column) -> Column:
        near, middle, far, beyond = (F.get("counted", i + band * n) for band in range(4))
        weighted = (near * 10 + middle * 5 + far) * F.col("m")
        score = F.ceil(F.try_divide(weighted.cast("double"), F.col("population").cast("double")))
        return F.struct((near + middle + far + beyond > 0).alias("scored"), score.cast("bigint").alias("score"))

    nowhere = F.struct(F.lit(False).alias("scored"), F.lit(None).cast("bigint").alias("score"))
    scores = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), at) if n else F.array().cast("array<struct<scored:boolean,score:bigint>>")
    columns = ("population", "longitude", "latitude")
    return counted.select(*columns, scores.alias("scores")).union(
        placed.where(~cells).select(*columns, F.array_repeat(nowhere, n))
    )


def scores_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city's score against the stop network of every feed snapshot, in one pass.

    Stops of all snapshots are counted at once; only sums per snapshot leave the points.
    """
    recs = records(spark, data_dir)
    stops = snapshot_stops(recs)
    numbered = snapshot_index(recs)
    per_point = _point_scores_by_snapshot(sp.distinct_points(points(spark, data_dir)), stops, numbered)
    per_snap = (
        per_point.select(F.posexplode("scores").alias("at", "of"))
        .where("of.scored")
        .groupBy((F.col("at") + 1).alias("idx"))
        .agg(
            F.count(F.lit(1)).alias("scored_points"),
            F.coalesce(F.sum("of.score"), F.lit(0)).alias("score_sum"),
            F.count_if(F.col("of.score").isNull()).alias("null_scores"),
        )
        .join(numbered, on="idx")
    )
    stop_counts = stops.groupBy("snapshot_at").agg(F.count(F.lit(1)).alias("stops"))
    snaps = recs.select("snapshot_at").where(F.col("snapshot_at").isNotNull()).distinct()
    return (
        snaps.join(stop_counts, on="snapshot_at", how="left")
        .join(per_snap, on="snapshot_at", how="left")
        .select(
            "snapshot_at",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stops", "scored_points", "score_sum", "null_scores")],
        )
    )


def score_change_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point, the first feed snapshot at which its own-cell score differs from the snapshot before.

    A point is scored in a snapshot when a stop of that snapshot lies in its
    cell. Its score changes when the value differs (null-safe) between two
    consecutive snapshots, when it gains its first stop (unscored before),
    or when it loses its last one (unscored after). Each point carries its
    scores in all snapshots, so neighbours are compared without a shuffle.
    Every distinct valid point appears; ``changed_at`` is null
    when its score never changes.
    """
    recs = records(spark, data_dir)
    snaps = snapshot_index(recs)
    scored = _point_scores_by_snapshot(sp.distinct_points(points(spark, data_dir)), snapshot_stops(recs), snaps)
    scores = F.col("scores")

    def change(after: Column, i: Column) -> Column:
        before = F.get(scores, i - 1)
        differs = (i > 0) & ~(before["scored"].eqNullSafe(after["scored"]) & before["score"].eqNullSafe(after["score"]))
        return F.when(differs, F.struct((i + 1).alias("idx"), before.alias("before"), after.alias("after")))

    def known(of: str) -> Column:
        # Without a stop there is no score, though the sum over none is 0.
        return F.when(F.col(f"_c.{of}.scored"), F.col(f"_c.{of}.score"))

    first = scored.withColumn("_c", F.get(F.filter(F.transform(scores, change), lambda c: c.isNotNull()), F.lit(0)))
    at = snaps.select(F.col("idx").alias("_at"), F.col("snapshot_at").alias("changed_at"))
    return first.join(F.broadcast(at), F.col("_c.idx") == F.col("_at"), how="left").select(
        "population", "longitude", "latitude", "changed_at",
        F.col("_c.before.scored").alias("scored_before"), known("before").alias("score_before"),
        F.col("_c.after.scored").alias("scored_after"), known("after").alias("score_after"),
        (known("after") - known("before")).alias("score_change"),
    )
