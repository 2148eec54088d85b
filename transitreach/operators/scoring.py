"""Accessibility score: distance bands, weighted per-capita score, nearest-stop mean.

Pairs arrive hash-partitioned by the merged point ``(pk, m)``; the rank
window and the per-point aggregate group by ``(ph, pk, m)``, which that
partitioning satisfies, so after the join they need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitreach.config import BAND_EDGES_M, BAND_WEIGHTS, NEAREST_K, SCORE_COLUMNS

STOP_ORDER = ("bus_stop_longitude", "bus_stop_latitude", "stop_group", "post")


def band_names(edges: Sequence[float] = BAND_EDGES_M) -> list[str]:
    """Column names of the bands, e.g. ``0_100_stops``."""
    return [f"{int(lo)}_{int(hi)}_stops" for lo, hi in zip(edges[:-1], edges[1:])]


# A merged point: hash of its key (so sorts compare longs), key, multiplicity.
POINT_GROUP = ("ph", "pk", "m")


def rank_by_distance(pairs: DataFrame, keys: Sequence[str] = POINT_GROUP, tie: Sequence[str] = STOP_ORDER) -> DataFrame:
    """Number each point's stops 1, 2, … nearest first; ties break on the stop columns."""
    tie = [c for c in tie if c in pairs.columns]
    w = Window.partitionBy(*keys).orderBy("distance", *tie)
    return pairs.withColumn("rank", F.row_number().over(w))


def k_nearest(pairs: DataFrame, k: int = NEAREST_K, keys: Sequence[str] = POINT_GROUP) -> DataFrame:
    """Keep each point's ``k`` nearest stops; Spark plans this as a per-group limit. Ranked pairs keep their rank."""
    ranked = pairs if "rank" in pairs.columns else rank_by_distance(pairs, keys)
    return ranked.where(F.col("rank") <= k)


def _take(rank: Column, m: Column, k: int) -> Column:
    # Each distance counts m times; the k smallest of that multiset take
    # min(m, k − (rank − 1)·m) copies of the rank-th distance.
    return F.greatest(F.lit(0), F.least(m, F.lit(k) - (rank - 1) * m))


def _in_band(weight: Column, lo: float, hi: float) -> Column:
    """Weight of a point's stops in one band."""
    return F.sum(F.when((F.col("distance") >= lo) & (F.col("distance") < hi), weight).otherwise(0))


def _mean_of_nearest(m: Column, k: int) -> Column:
    """Mean of the ``k`` smallest distances of the list ``nearest``, each repeated ``m`` times."""
    taken = [(F.get("nearest", F.lit(i)), _take(F.lit(i + 1), m, k)) for i in range(k)]
    total = sum((F.coalesce(d * n, F.lit(0.0)) for d, n in taken), F.lit(0.0))
    return total / sum((F.when(d.isNotNull(), n).otherwise(0) for d, n in taken), F.lit(0))


def score_points(
    pairs: DataFrame,
    edges: Sequence[float] = BAND_EDGES_M,
    weights: Sequence[int] = BAND_WEIGHTS,
    k: int = NEAREST_K,
) -> DataFrame:
    """One scored row per point that has at least one pair.

    ``pairs`` carries ``pk, population, longitude, latitude, m, distance``
    and the stop columns. Band counts are ``m ×`` the stops in each half-open
    band; ``score = ceil(Σ weight·count / population)``, null for population
    0; ``avg_3_distances`` is the mean of the ``k`` smallest distances when
    each is repeated ``m`` times, or of all of them if there are fewer.

    Instead of pairs there may be one row per point, with the number of stops
    ``counted`` per band and the ``nearest`` distances in ascending order.
    """
    names = band_names(edges)
    m = F.col("m")
    if "counted" in pairs.columns:
        agg = pairs.select(
            *POINT_GROUP, "population", "longitude", "latitude",
            *[(F.get("counted", F.lit(i)) * m).alias(name) for i, name in enumerate(names)],
            _mean_of_nearest(m, k).alias("avg_3_distances"),
        )
    else:
        # Equal distances give the same mean whichever stop ranks first, so the
        # window sorts narrow rows on distance alone.
        narrow = pairs.select(*POINT_GROUP, "population", "longitude", "latitude", "distance")
        ranked = rank_by_distance(narrow, tie=())
        take = _take(F.col("rank"), m, k)
        agg = ranked.groupBy(*POINT_GROUP).agg(
            F.first("population").alias("population"),
            F.first("longitude").alias("longitude"),
            F.first("latitude").alias("latitude"),
            *[(_in_band(F.lit(1), lo, hi) * m).alias(name) for lo, hi, name in zip(edges[:-1], edges[1:], names)],
            (F.sum(F.col("distance") * take) / F.sum(take)).alias("avg_3_distances"),
        )
    weighted = sum((F.col(f"`{n}`") * w for n, w in zip(names, weights)), F.lit(0))
    return agg.withColumn("score", F.ceil(F.try_divide(weighted.cast("double"), F.col("population").cast("double"))))


def score_by_service(
    pairs: DataFrame,
    edges: Sequence[float] = BAND_EDGES_M,
    weights: Sequence[int] = BAND_WEIGHTS,
    per_stop: int = 24,
) -> DataFrame:
    """One row per point with a pair, scored by the ``service`` of its stops, a whole number of departures.

    ``per_stop`` departures weigh as much as one stop does in
    :func:`score_points`. The score is the exact ratio rounded up, null for
    population 0. Needs no ranking, so pairs are only aggregated.
    """
    served = [n.replace("_stops", "_departures") for n in band_names(edges)]
    if "counted" in pairs.columns:
        per_point = pairs.select(
            "population", "longitude", "latitude",
            *[(F.get("counted", F.lit(i)) * F.col("m")).alias(out) for i, out in enumerate(served)],
        )
    else:
        per_point = pairs.groupBy(*POINT_GROUP).agg(
            *[F.first(c).alias(c) for c in ("population", "longitude", "latitude")],
            *[
                (_in_band(F.col("service"), lo, hi) * F.col("m")).alias(out)
                for lo, hi, out in zip(edges[:-1], edges[1:], served)
            ],
        )
    total = sum((F.col(f"`{n}`") * w for n, w in zip(served, weights)), F.lit(0)).cast("bigint")
    people = F.nullif(F.col("population").cast("bigint") * per_stop, F.lit(0))
    # Whole-number division drops the fraction; a positive one rounds up.
    score = F.call_function("div", total, people) + F.when((total % people != 0) & (people > 0), 1).otherwise(0)
    return per_point.select(
        F.col("population").cast("bigint").alias("population"), "longitude", "latitude",
        *[F.col(f"`{n}`").cast("bigint").alias(n) for n in served], score.cast("bigint").alias("score"),
    )


def score_report(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The scored-point columns in their output order and types, after any ``extra`` columns."""
    return df.select(
        *extra,
        F.col("population").cast("bigint").alias("population"),
        "longitude",
        "latitude",
        *[F.col(f"`{c}`").cast("bigint").alias(c) for c in SCORE_COLUMNS[3:6]],
        F.col("score").cast("bigint").alias("score"),
        F.col("avg_3_distances").cast("double").alias("avg_3_distances"),
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-served points: score descending (nulls last), then mean
    distance, longitude, latitude and population ascending, with their rank."""
    order = [
        F.col("score").desc_nulls_last(),
        F.col("avg_3_distances").asc_nulls_last(),
        F.col("longitude").asc(),
        F.col("latitude").asc(),
        F.col("population").asc(),
    ]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns
    )
