"""One population grid from overlapping density maps, the newest map counting where maps overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.functions.geo import is_finite

# Cells of the mosaic in a degree.
CELLS_PER_DEG = 1000


def _degree_tiles(maps: DataFrame) -> DataFrame:
    """Each map once for every whole-degree square that its extent touches."""
    def span(lo: str, hi: str):
        return F.sequence(F.floor(lo), F.floor(hi))

    edges = ("left_lon", "right_lon", "bottom_lat", "top_lat")
    usable = (F.col("left_lon") < F.col("right_lon")) & (F.col("bottom_lat") < F.col("top_lat"))
    for edge in edges:
        usable = usable & is_finite(edge)
    return (
        maps.where(usable)
        .select("image_id", "captured_on", *edges, F.explode(span("left_lon", "right_lon")).alias("tile_x"))
        .select("*", F.explode(span("bottom_lat", "top_lat")).alias("tile_y"))
    )


def without_covered(points: DataFrame, maps: DataFrame) -> DataFrame:
    """Drop the points that lie within the extent of a newer map.

    ``points`` has ``image_id, longitude, latitude``; ``maps`` has one row
    per map that counts: ``image_id, captured_on`` and its extent. Newer
    means a later date, then the greater id. The left and top edges belong
    to a map. A point is compared only with the newer maps that touch its
    whole-degree square, and it is never copied.
    """
    tiles = _degree_tiles(maps)
    newer = tiles.select(
        "tile_x", "tile_y", "left_lon", "right_lon", "bottom_lat", "top_lat",
        F.struct("captured_on", "image_id").alias("age"),
    )
    own = maps.select("image_id", F.struct("captured_on", "image_id").alias("own_age"))
    placed = points.join(own, on="image_id", how="left").withColumns(
        {"tile_x": F.floor("longitude"), "tile_y": F.floor("latitude")}
    )
    p, n = placed.alias("p"), newer.alias("n")
    covered = (
        (F.col("p.tile_x") == F.col("n.tile_x")) & (F.col("p.tile_y") == F.col("n.tile_y"))
        & (F.col("n.age") > F.col("p.own_age"))
        & (F.col("p.longitude") >= F.col("n.left_lon")) & (F.col("p.longitude") < F.col("n.right_lon"))
        & (F.col("p.latitude") > F.col("n.bottom_lat")) & (F.col("p.latitude") <= F.col("n.top_lat"))
    )
    return p.join(n, covered, "left_anti").select(*points.columns)


def population_cells(points: DataFrame) -> DataFrame:
    """Population, points and maps per cell of 0.001 degrees: ``x, y, population, points, maps``.

    Positions have six decimals, so they are counted in millionths first;
    a position on a cell's edge then falls in the right cell.
    """
    def cell(position: str):
        return F.floor(F.round(F.col(position) * 1e6) / (1_000_000 // CELLS_PER_DEG)).cast("bigint")

    # Summed per map first: the counting of distinct maps then handles one row per map and cell.
    per_map = points.groupBy("image_id", cell("longitude").alias("x"), cell("latitude").alias("y")).agg(
        F.sum(F.col("population").cast("bigint")).alias("population"), F.count(F.lit(1)).alias("points")
    )
    return per_map.groupBy("x", "y").agg(
        F.sum("population").alias("population"), F.sum("points").alias("points"), F.count(F.lit(1)).alias("maps")
    )
