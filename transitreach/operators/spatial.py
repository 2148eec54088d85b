"""Spatial grid and point–stop pairing.

A grid turns the distance join into an equi-join on cell indices. Stops are
the small side: each stop is copied into the cells whose points may pair
with it, and the copy is broadcast when its size has been checked;
otherwise both sides shuffle on the cell with a salt, so one dense cell is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.config import CITY_EXTENT, JOIN_CELL_DEG
from transitreach.functions.geo import grid_index, haversine_m, is_finite

# Largest number of stop copies broadcast to every task; beyond it the join
# shuffles both sides with a salt.
BROADCAST_MAX_ROWS = 2_000_000
# Number of salt values used when the join shuffles.
SHUFFLE_SALTS = 16

POINT_KEYS = ("population", "longitude", "latitude")
# Columns that identify a merged point in pair tables: a 64-bit hash of the
# key first, so sorts compare longs, then the exact key and multiplicity.
POINT_GROUP = ("ph", "pk", "m")


def valid_points(points: DataFrame) -> DataFrame:
    """Point rows that can be scored: a population and a finite position."""
    return points.where(
        F.col("population").isNotNull() & is_finite("longitude") & is_finite("latitude")
    )


def _unsigned_zero(c: str) -> Column:
    # -0.0 and 0.0 are one position.
    return F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c))


def point_key() -> Column:
    """A string key that identifies a (population, longitude, latitude) triple exactly.

    Grouping and windowing on one non-floating key lets the window and the
    aggregate after the join reuse the partitioning of the point dedup.
    """
    return F.concat_ws(
        "|",
        F.col("population").cast("string"),
        F.col("longitude").cast("string"),
        F.col("latitude").cast("string"),
    )


def pair_partitions(df: DataFrame) -> int:
    """Partitions for tables that fan out into point–stop pairs.

    At least the session's shuffle partitions and default parallelism, so a
    small point table is not coalesced into a few tasks before each point
    expands into many pairs.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def distinct_points(points: DataFrame) -> DataFrame:
    """Valid points merged by exact triple: ``pk, population, longitude, latitude, m``.

    ``m`` is the number of identical rows. The aggregate combines map-side,
    so a triple repeated millions of times costs one row per task. The result
    is hash-partitioned on ``pk`` into :func:`pair_partitions` parts; the
    pairing, the rank window and the per-point aggregate all keep that
    partitioning.
    """
    norm = valid_points(points).select(
        F.col("population"),
        _unsigned_zero("longitude").alias("longitude"),
        _unsigned_zero("latitude").alias("latitude"),
    )
    return (
        norm.withColumn("pk", point_key())
        .groupBy("pk")
        .agg(
            F.first("population").alias("population"),
            F.first("longitude").alias("longitude"),
            F.first("latitude").alias("latitude"),
            F.count(F.lit(1)).alias("m"),
        )
        .withColumn("ph", F.xxhash64("pk"))
        # m depends on pk only, so (pk, m) groups exactly like pk; being a
        # different key set, this exchange is not merged into the aggregate's
        # and keeps its partition count.
        .repartition(pair_partitions(points), "pk", "m")
    )


def assign_grid(
    df: DataFrame,
    left: float = CITY_EXTENT.left,
    bottom: float = CITY_EXTENT.bottom,
    cell_size: float = JOIN_CELL_DEG,
    lon: str = "longitude",
    lat: str = "latitude",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Add the join-grid cell ``x, y``, truncated toward zero, with no bounds check."""
    return df.withColumn(x, grid_index(lon, left, cell_size)).withColumn(y, grid_index(lat, bottom, cell_size))


def occupied_cells(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """The distinct cells holding at least one row."""
    return df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()).distinct()


def _offsets(ring: int) -> Column:
    return F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx in range(-ring, ring + 1)
            for dy in range(-ring, ring + 1)
        ]
    )


def neighbour_cells(cells: DataFrame, ring: int = 1, x: str = "x", y: str = "y") -> DataFrame:
    """Every cell within ``ring`` cells of an input cell, the cell itself included."""
    return (
        cells.select(x, y, F.inline(_offsets(ring)))
        .select((F.col(x) + F.col("dx")).alias("adj_x"), (F.col(y) + F.col("dy")).alias("adj_y"))
        .distinct()
    )


def spread_over_ring(df: DataFrame, ring: int, x: str = "x", y: str = "y") -> DataFrame:
    """Copy each row into the ``(2·ring+1)²`` cells around its own, renaming the target cell ``x, y``."""
    if ring == 0:
        return df
    rest = [c for c in df.columns if c not in (x, y)]
    return df.select(*rest, x, y, F.inline(_offsets(ring))).select(
        *rest, (F.col(x) + F.col("dx")).alias(x), (F.col(y) + F.col("dy")).alias(y)
    )


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every task sends one partial count."""
    return df.count() <= max_rows


def join_on_cells(
    points: DataFrame,
    stops: DataFrame,
    keys: Sequence[str] = ("x", "y"),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salts: int = SHUFFLE_SALTS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Inner equi-join of points to stop copies on the cell keys.

    The stop side is broadcast only after a bounded count shows it fits (or
    when the caller has already checked, ``broadcast=True``); otherwise the
    points are salted and the stops copied once per salt, so a dense cell is
    split over ``salts`` tasks instead of landing on one.
    """
    keys = list(keys)
    if broadcast is None:
        broadcast = has_at_most(stops, broadcast_max_rows)
    if broadcast:
        return points.join(F.broadcast(stops), on=keys, how="inner")
    salted_points = points.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(salts)))
    salted_stops = stops.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_points.join(salted_stops, on=[*keys, "_salt"], how="inner").drop("_salt")


def stop_side(stops: DataFrame, extra: Sequence[str] = ("stop_group", "post")) -> DataFrame:
    """Stops renamed for pairing: ``bus_stop_longitude, bus_stop_latitude`` plus ``extra``."""
    return stops.select(
        *extra,
        F.col("longitude").alias("bus_stop_longitude"),
        F.col("latitude").alias("bus_stop_latitude"),
    )


def cell_sides(
    points: DataFrame,
    stops: DataFrame,
    ring: int = 0,
    left: float = CITY_EXTENT.left,
    bottom: float = CITY_EXTENT.bottom,
    cell_size: float = JOIN_CELL_DEG,
) -> tuple[DataFrame, DataFrame]:
    """Points in their cell ``x, y``, and stops copied into every cell whose points they pair with."""
    p = assign_grid(points, left, bottom, cell_size).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = assign_grid(stop_side(stops, [c for c in stops.columns if c not in ("longitude", "latitude")]),
                    left, bottom, cell_size, lon="bus_stop_longitude", lat="bus_stop_latitude")
    return p, spread_over_ring(s.where(F.col("x").isNotNull() & F.col("y").isNotNull()), ring)


def cell_pairs(
    points: DataFrame,
    stops: DataFrame,
    ring: int = 0,
    left: float = CITY_EXTENT.left,
    bottom: float = CITY_EXTENT.bottom,
    cell_size: float = JOIN_CELL_DEG,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Pair each point with the stops whose cell lies within ``ring`` cells of its own.

    ``ring=0`` pairs a point only with the stops of its own cell; ``ring=1``
    with those of the 3×3 block around it. Adds ``distance`` in metres.
    """
    p, s = cell_sides(points, stops, ring, left, bottom, cell_size)
    return with_distance(join_on_cells(p, s, broadcast_max_rows=broadcast_max_rows))


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add the ``distance`` in metres between a pair's point and stop."""
    return pairs.withColumn(
        "distance", haversine_m("longitude", "latitude", "bus_stop_longitude", "bus_stop_latitude")
    )
