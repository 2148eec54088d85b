"""The exact search for each point's nearest stops, and for all stops within a radius."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitreach.config import CITY_EXTENT, EARTH_RADIUS_M, JOIN_CELL_DEG
from transitreach.operators.blocks import nearest_by_blocks, stops_in_reach
from transitreach.operators.scoring import rank_by_distance
from transitreach.operators.spatial import (
    BROADCAST_MAX_ROWS,
    POINT_GROUP,
    join_on_cells,
    pair_partitions,
    spread_over_ring,
    stop_side,
    with_distance,
)
from transitreach.operators.tiles import counted_stops, nearest_stops
from transitreach.sources.workspace import checkpoint

# Finest cell of the search grid in degrees, the factor by which cells grow
# from one level to the next, and the safety margin (metres) kept between a
# candidate's distance and the proven lower bound.
SEARCH_BASE_CELL_DEG = JOIN_CELL_DEG
SEARCH_GROWTH = 4
# Grid cells stay below this size in degrees; points with too few stops that near are far points.
FAR_CELL_DEG = 2.0
# Far points are paired with every stop up to this number of pairs, and block by block beyond it.
MOST_FAR_PAIRS = 20_000_000
# Height of a search cell over its width, in degrees: the cosine of the study
# area's latitude makes cells about square on the ground there.
SEARCH_ASPECT = math.cos(math.radians((CITY_EXTENT.top + CITY_EXTENT.bottom) / 2))
_BOUND_MARGIN_M = 0.01


def _level_sizes(base: float, growth: int) -> list[float]:
    sizes = []
    size = base
    while size < FAR_CELL_DEG:
        sizes.append(size)
        size *= growth
    return sizes


def _size_of(level: Column, sizes: Sequence[float]) -> Column:
    # The same literal doubles for points and stops, so both fall in the same cells.
    return F.element_at(F.array(*[F.lit(float(v)) for v in sizes]), (level + 1).cast("int"))


def _cells_at(df: DataFrame, size_x: Column, size_y: Column, lon: str, lat: str) -> DataFrame:
    return df.withColumn("x", F.floor((F.col(lon) + 180.0) / size_x).cast("long")).withColumn(
        "y", F.floor((F.col(lat) + 90.0) / size_y).cast("long")
    )


def _block_bound(size_x: Column, size_y: Column) -> Column:
    """Lower bound, in metres, on the distance from a point to any stop outside its 3×3 block.

    A stop outside the block differs from the point by at least the gap to
    the block edge in latitude or in longitude. A latitude gap of g is at
    least R·g; a longitude gap of g (up to 90°) is at least
    R·asin(cos φ · sin g), the distance to the meridian g away.
    """
    lat_lo = (F.col("y") - 1) * size_y - 90.0
    lat_hi = (F.col("y") + 2) * size_y - 90.0
    lon_lo = (F.col("x") - 1) * size_x - 180.0
    lon_hi = (F.col("x") + 2) * size_x - 180.0
    gap_lat = F.least(F.col("latitude") - lat_lo, lat_hi - F.col("latitude"))
    gap_lon = F.least(F.col("longitude") - lon_lo, lon_hi - F.col("longitude"))
    # A block that reaches past ±180° misses stops across the antimeridian.
    gap_lon = F.when((lon_lo < -180.0) | (lon_hi > 180.0), F.lit(0.0)).otherwise(gap_lon)
    lat_bound = F.lit(EARTH_RADIUS_M) * F.radians(F.least(gap_lat, F.lit(180.0)))
    lon_bound = F.lit(EARTH_RADIUS_M) * F.asin(
        F.cos(F.radians(F.col("latitude"))) * F.sin(F.radians(F.least(gap_lon, F.lit(90.0))))
    )
    return F.least(lat_bound, lon_bound) - F.lit(_BOUND_MARGIN_M)


def _radius_level(sizes_x: Sequence[float], sizes_y: Sequence[float], radius_m: float) -> Column:
    """First level at which a point's block bound can reach ``radius_m`` at its latitude.

    The point lies inside the centre cell, so every gap is at least one cell.
    """
    if radius_m <= 0:
        return F.lit(0)
    level = F.lit(len(sizes_x))
    cos_lat = F.cos(F.radians(F.col("latitude")))
    for i in reversed(range(len(sizes_x))):
        gx = math.radians(min(sizes_x[i], 90.0))
        gy = math.radians(min(sizes_y[i], 180.0))
        reach = F.least(F.lit(EARTH_RADIUS_M * gy), F.lit(EARTH_RADIUS_M) * F.asin(cos_lat * F.lit(math.sin(gx))))
        level = F.when(reach - F.lit(_BOUND_MARGIN_M) >= F.lit(float(radius_m)), F.lit(i)).otherwise(level)
    return level


def nearest_candidates(
    points: DataFrame,
    stops: DataFrame,
    k: int,
    radius_m: float = 0.0,
    base_cell_deg: float = SEARCH_BASE_CELL_DEG,
    growth: int = SEARCH_GROWTH,
    stop_cols: Sequence[str] = ("stop_group", "post"),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    aspect: float = SEARCH_ASPECT,
    most_far_pairs: int = MOST_FAR_PAIRS,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """For every point, a candidate set that provably holds its ``k`` nearest
    stops and every stop closer than ``radius_m``; exact over all stops.

    ``points`` needs ``pk, longitude, latitude``. The search uses a pyramid
    of grids whose cells grow ``growth`` times per level. Stops are counted
    per 3×3 block at every level (one row per occupied block), and each point
    starts at the first level whose block holds ``k`` stops and whose bound
    can cover ``radius_m``. A point is settled when its block holds ``k``
    stops closer than any stop outside the block can be, and that bound also
    exceeds ``radius_m``; otherwise it moves one level up. Most points settle
    in the first round and the rest one level later, and each round's verdict
    is checkpointed, which keeps plans short. Points that no level settles
    are far from the stops: few pairs are formed in full, and otherwise
    blocks of stops that can't hold a nearest one are left out. Returns pairs:
    the point columns, ``stop_cols``, ``bus_stop_longitude,
    bus_stop_latitude`` and ``distance``.

    Without a radius, only the ``k`` nearest stops are returned, with their
    ``rank``; they are found among the blocks of stops in reach, with no
    search by level. With the ``edges`` of distance bands, the last one being
    the radius, stops are not listed: there is one row per point, with the
    stops ``counted`` per band and the ``nearest`` distances.
    """
    if edges or (k > 0 and radius_m <= 0):
        p, s = stops_in_reach(points, stop_side(stops, () if edges else stop_cols), k, max(edges or (radius_m,)))
        return counted_stops(p, s, edges, k) if edges else nearest_stops(p, s, k)
    sizes = _level_sizes(base_cell_deg, growth)
    sizes_y = [v * aspect for v in sizes]
    top = len(sizes)
    # Every level copies the stops: derive them once.
    base_stops = checkpoint(stop_side(stops, stop_cols))
    stop_count = base_stops.count()
    if not stop_count:
        return _empty_pairs(points, base_stops)
    copies = [
        spread_over_ring(
            _cells_at(base_stops, F.lit(float(size)), F.lit(float(sizes_y[i])), "bus_stop_longitude",
                      "bus_stop_latitude"), 1
        ).withColumn("level", F.lit(i))
        for i, size in enumerate(sizes)
    ]
    # The copies are read in every round: materialise them once.
    stop_copies = checkpoint(reduce(DataFrame.unionByName, copies))
    small = 9 * top * stop_count <= broadcast_max_rows
    block_counts = stop_copies.groupBy("level", "x", "y").agg(F.count(F.lit(1)).alias("_n"))

    # Start level: the first level whose block holds k stops, and whose bound can reach the radius. The former is the
    # same for all points of a finest cell, so it is looked up once per occupied cell; coarser cells contain finer ones.
    cols = points.columns
    placed = _cells_at(points, F.lit(float(sizes[0])), F.lit(float(sizes_y[0])), "longitude", "latitude")
    placed = placed.withColumnsRenamed({"x": "fine_x", "y": "fine_y"})
    wider = F.pow(F.lit(growth), F.col("level"))
    tried = (
        placed.select("fine_x", "fine_y")
        .distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top - 1))))
        .withColumn("x", F.floor(F.col("fine_x") / wider))
        .withColumn("y", F.floor(F.col("fine_y") / wider))
    )
    first = (
        tried.join(block_counts.where(F.col("_n") >= k), on=["level", "x", "y"])
        .groupBy("fine_x", "fine_y")
        .agg(F.min("level").alias("_first"))
    )
    level = F.greatest(F.coalesce("_first", F.lit(top)), _radius_level(sizes, sizes_y, radius_m))
    parts = pair_partitions(points)
    started = placed.join(first, on=["fine_x", "fine_y"], how="left").select(*cols, level.alias("level"))
    pending = checkpoint(started.repartition(parts, "pk", "m"))
    settled: list[DataFrame] = []
    far = [pending.where(F.col("level") >= top)]
    for _ in range(top):
        pending = pending.where(F.col("level") < top)
        if pending.isEmpty():
            break
        size_x, size_y = _size_of(F.col("level"), sizes), _size_of(F.col("level"), sizes_y)
        p = _cells_at(pending, size_x, size_y, "longitude", "latitude").withColumn("_bound", _block_bound(size_x, size_y))
        pairs = with_distance(join_on_cells(p, stop_copies, keys=("level", "x", "y"), broadcast=small))
        if k <= 0:
            # Only the radius matters: a point is settled as soon as its block
            # bound covers the radius, whatever its candidates.
            covered = F.col("_bound") >= F.lit(float(radius_m))
            settled.append(
                pairs.where(covered & (F.col("distance") < F.lit(float(radius_m)))).drop("x", "y", "level", "_bound")
            )
            pending = checkpoint(p.where(~covered).select(*cols, (F.col("level") + 1).alias("level")))
        else:
            # One window pass ranks each point's candidates and counts those proven
            # nearer than anything outside the block.
            ranked = rank_by_distance(pairs)
            proven = F.count_if((F.col("rank") <= k) & (F.col("distance") < F.col("_bound"))).over(
                Window.partitionBy(*POINT_GROUP)
            )
            ok = (proven >= k) & (F.col("_bound") >= F.lit(float(radius_m)))
            found = checkpoint(
                ranked.withColumn("_ok", ok).where(F.col("_ok") & _needed(k, radius_m)).drop("x", "y", "level", "_bound", "rank", "_ok")
            )
            settled.append(found)
            pending = checkpoint(
                pending.join(found.select("pk").distinct(), on="pk", how="left_anti")
                .withColumn("level", F.col("level") + 1)
            )
        far.append(pending.where(F.col("level") >= top))
    rest = checkpoint(reduce(DataFrame.unionByName, far).select(*cols))
    far_count = rest.count()
    if far_count:
        if far_count * stop_count <= most_far_pairs:
            one_cell = {"x": F.lit(0), "y": F.lit(0)}
            pairs = with_distance(join_on_cells(
                rest.withColumns(one_cell), base_stops.withColumns(one_cell), broadcast=stop_count <= broadcast_max_rows
            )).drop("x", "y")
        else:
            pairs = nearest_by_blocks(rest, base_stops, k, radius_m, broadcast_max_rows)
        settled.append(rank_by_distance(pairs).where(_needed(k, radius_m)).drop("rank").select(*cols, *base_stops.columns, "distance"))
    if not settled:
        return _empty_pairs(points, base_stops)
    return reduce(DataFrame.unionByName, settled)


def _needed(k: int, radius_m: float) -> Column:
    return (F.col("rank") <= k) | (F.col("distance") < F.lit(float(radius_m)))


def _empty_pairs(points: DataFrame, stops: DataFrame) -> DataFrame:
    fields = points.schema.fields + stops.schema.fields + [T.StructField("distance", T.DoubleType())]
    return points.sparkSession.createDataFrame([], T.StructType(fields))
