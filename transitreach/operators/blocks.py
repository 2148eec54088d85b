"""Stops that may count for a point, found by whole blocks of stops instead of one by one.

Points and stops are grouped into blocks. The distance between two blocks' centres, give or take their radii, bounds
every distance between their members. Blocks of stops that can neither hold one of the nearest stops nor reach into
the radius are left out; the others are split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.config import BAND_EDGES_M, EARTH_RADIUS_M, JOIN_CELL_DEG, NEAREST_K
from transitreach.functions.geo import haversine_m, is_finite
from transitreach.operators import spatial as sp
from transitreach.operators.tiles import counted_stops
from transitreach.sources.workspace import checkpoint, write_and_read

# Pairing each stop costs less than counting by group while no cell has more stops than this, and all cells few pairs.
DENSE_CELL_STOPS, FEW_PAIRS = 2_000, 10_000_000
# Sizes of the blocks that stops are searched with, as doublings of a join cell's side; the first spans 205 degrees.
FAR_HALVINGS = (12, 9, 6, 3, 0)
# Slack (metres) that keeps rounding from moving a distance across a bound.
_MARGIN_M = 0.01


def scoring_pairs(
    points: DataFrame,
    stops: DataFrame,
    ring: int = 0,
    edges: Sequence[float] = BAND_EDGES_M,
    k: int = NEAREST_K,
    dense_cell_stops: int = DENSE_CELL_STOPS,
    broadcast_max_rows: int = sp.BROADCAST_MAX_ROWS,
    weight: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Pairs from which :func:`~transitreach.operators.scoring.score_points` gets each point's exact score.

    ``points`` are merged points, ``stops`` the stops paired within ``ring``
    cells. Small tables give all pairs. If a cell has more than
    ``dense_cell_stops`` stops, or the pairs are many, there is one row per
    point instead, with the stops ``counted`` per band and its ``nearest``
    distances. With ``weight``, a column of ``stops``, a stop counts by that
    number instead of as one. ``points`` are read more than once, so they are
    written first unless they are ``stored`` in a table already.
    """
    p, s = sp.cell_sides(points, stops, ring)
    written = p if stored else write_and_read(p, "points-in-cells")
    people = written.groupBy("x", "y").agg(F.count(F.lit(1)).alias("points"))
    load = s.groupBy("x", "y").count().join(people, ["x", "y"], "left").agg(
        F.max("count").alias("busiest"), F.sum("count").alias("copies"), F.sum(F.col("count") * F.col("points")).alias("pairs")
    ).first()
    if (load["busiest"] or 0) <= dense_cell_stops and (load["pairs"] or 0) <= FEW_PAIRS:
        return sp.with_distance(sp.join_on_cells(p, s, broadcast=(load["copies"] or 0) <= broadcast_max_rows))
    # The key takes more space than all else, and follows from the point itself.
    return counted_stops(written.drop("pk"), s, edges, k, weight).withColumn("pk", sp.point_key())


def stops_in_reach(points: DataFrame, stops: DataFrame, k: int, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """Points in blocks ``x, y``, and the stops copied to every block for which they may matter.

    These are all that may be among a point's ``k`` nearest or lie within ``radius_m`` of it, wherever on earth.
    """
    p, s, reached = _reached(points, stops, k, radius_m)
    copies = s.join(reached, ["sx", "sy"]).withColumnsRenamed({"px": "x", "py": "y"}).drop("sx", "sy")
    return p.withColumnsRenamed({"px": "x", "py": "y"}), copies


def nearest_by_blocks(
    points: DataFrame, stops: DataFrame, k: int, radius_m: float, broadcast_max_rows: int = sp.BROADCAST_MAX_ROWS
) -> DataFrame:
    """Pairs that hold each point's ``k`` nearest stops and all stops within ``radius_m``, wherever on earth they lie."""
    p, s, reached = _reached(points, stops, k, radius_m)
    near = sp.join_on_cells(p, reached, keys=("px", "py"), broadcast_max_rows=broadcast_max_rows)
    pairs = sp.join_on_cells(near, s, keys=("sx", "sy"), broadcast_max_rows=broadcast_max_rows)
    return sp.with_distance(pairs.drop("px", "py", "sx", "sy"))


def _reached(points: DataFrame, stops: DataFrame, k: int, radius_m: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    p = write_and_read(_in_blocks(points, "longitude", "latitude", "p"), "points-in-blocks")
    placed = stops.where(is_finite("bus_stop_longitude") & is_finite("bus_stop_latitude"))
    s = checkpoint(_in_blocks(placed, "bus_stop_longitude", "bus_stop_latitude", "s"))
    boxes = checkpoint(_boxes(p, "longitude", "latitude", "p")), checkpoint(_boxes(s, "bus_stop_longitude", "bus_stop_latitude", "s"))
    return p, s, _blocks_in_reach(*boxes, k, radius_m)


def _in_blocks(df: DataFrame, lon: str, lat: str, of: str) -> DataFrame:
    return df.withColumns({
        f"{of}x": F.floor(F.col(lon) / F.lit(JOIN_CELL_DEG)).cast("long"),
        f"{of}y": F.floor(F.col(lat) / F.lit(JOIN_CELL_DEG)).cast("long"),
    })


def _boxes(df: DataFrame, lon: str, lat: str, of: str) -> DataFrame:
    """Per finest block the bounding box of its members and their number."""
    return df.groupBy(f"{of}x", f"{of}y").agg(
        F.min(lon).alias("left"), F.max(lon).alias("right"), F.min(lat).alias("bottom"), F.max(lat).alias("top"),
        F.count(F.lit(1)).alias("n"),
    )


def _circles(boxes: DataFrame, halvings_left: int, of: str) -> DataFrame:
    """Blocks of one level, each with its number of members, a centre, and a radius that covers all members."""
    merged = (
        boxes.withColumns({c: F.shiftright(c, halvings_left) for c in (f"{of}x", f"{of}y")})
        .groupBy(f"{of}x", f"{of}y")
        .agg(F.min("left").alias("left"), F.max("right").alias("right"), F.min("bottom").alias("bottom"),
             F.max("top").alias("top"), F.sum("n").alias("n"))
    )
    # The haversine formula with half the box's sides, at its widest parallel, is an upper bound from centre to corner.
    widest = (
        F.when((F.col("bottom") > 0) & (F.col("top") <= 90), F.col("bottom"))
        .when((F.col("top") < 0) & (F.col("bottom") >= -90), F.col("top"))
        .otherwise(F.lit(0.0))
    )
    up = F.sin(F.radians(F.col("top") - F.col("bottom")) / 4)
    across = F.cos(F.radians(widest)) * F.sin(F.radians(F.col("right") - F.col("left")) / 4)
    radius = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(up * up + across * across)))
    return merged.select(
        f"{of}x", f"{of}y", F.col("n").alias(f"{of}_n"),
        ((F.col("left") + F.col("right")) / 2).alias(f"{of}_lon"),
        ((F.col("bottom") + F.col("top")) / 2).alias(f"{of}_lat"),
        radius.alias(f"{of}_radius"),
    )


def _blocks_in_reach(points: DataFrame, stops: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Pairs of finest blocks ``px, py, sx, sy`` whose members may be near enough to each other.

    The block that bounds the nearest stops is never dropped, so for ``k`` of
    1 or more each block of points keeps at least one row.
    """
    reached = None
    for above_left, left in zip([None, *FAR_HALVINGS], FAR_HALVINGS):
        p, s = _circles(points, left, "p"), _circles(stops, left, "s")
        if reached is None:
            pairs = p.crossJoin(s)
        else:
            above = reached.withColumnsRenamed({"px": "up_px", "py": "up_py", "sx": "up_sx", "sy": "up_sy"})
            p = p.withColumns({"up_px": F.shiftright("px", above_left - left), "up_py": F.shiftright("py", above_left - left)})
            s = s.withColumns({"up_sx": F.shiftright("sx", above_left - left), "up_sy": F.shiftright("sy", above_left - left)})
            pairs = above.join(p, on=["up_px", "up_py"]).join(s, on=["up_sx", "up_sy"])
        between = haversine_m("p_lon", "p_lat", "s_lon", "s_lat")
        slack = F.col("p_radius") + F.col("s_radius") + F.lit(_MARGIN_M)
        pairs = pairs.select("px", "py", "sx", "sy", "s_n", (between - slack).alias("_least"), (between + slack).alias("_most"))
        block = Window.partitionBy("px", "py")
        # The k nearest stops lie no farther than the first bound within which blocks hold k stops.
        pairs = pairs.withColumn("_within", F.sum("s_n").over(block.orderBy("_most")))
        nearest = F.min(F.when(F.col("_within") >= k, F.col("_most"))).over(block)
        reach = F.when(nearest.isNotNull(), F.greatest(nearest, F.lit(radius_m))) if k > 0 else F.lit(radius_m)
        near = pairs.withColumn("_reach", reach).where("_reach IS NULL OR _least <= _reach")
        reached = checkpoint(near.select("px", "py", "sx", "sy"))
    return reached
