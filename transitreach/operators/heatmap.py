"""Scored points to dense heatmap layers, legends and colour intensities.

The dense grid is generated with ``spark.range`` and left-joined to the
winning row of each cell, so no raster is built on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.config import CITY_EXTENT, MAP_CELL_DEG, Extent
from transitreach.functions.geo import grid_index

LAYERS = ("score", "avg_3_distances")


def grid_shape(extent: Extent = CITY_EXTENT, cell_size: float = MAP_CELL_DEG) -> tuple[int, int]:
    """Columns and rows of the map grid; the last partial column and row are dropped."""
    return int(extent.width_deg / cell_size), int(extent.height_deg / cell_size)


def scan_order() -> list[Column]:
    """The order in which rows overwrite a cell: north to south, then west to east, then population."""
    return [F.col("latitude").desc(), F.col("longitude").asc(), F.col("population").asc()]


def rasterize(
    df: DataFrame,
    values: Sequence[str] = LAYERS,
    extent: Extent = CITY_EXTENT,
    cell_size: float = MAP_CELL_DEG,
) -> DataFrame:
    """One row per occupied map cell ``x, y`` holding the values of the last row in scan order.

    ``x`` counts cells east of the left edge and ``y`` south of the top edge,
    both truncated toward zero; rows outside the grid are dropped. The last
    row is the one with the smallest latitude, then the largest longitude,
    then the largest population; its nulls stay null.
    """
    width, height = grid_shape(extent, cell_size)
    cells = df.select(
        grid_index("longitude", extent.left, cell_size).alias("x"),
        grid_index("latitude", extent.top, cell_size, descending=True).alias("y"),
        F.struct(*[F.col(v).cast("double").alias(v) for v in values]).alias("v"),
        F.struct(-F.col("latitude"), F.col("longitude"), F.col("population")).alias("o"),
    ).where((F.col("x") >= 0) & (F.col("x") < width) & (F.col("y") >= 0) & (F.col("y") < height))
    return cells.groupBy("x", "y").agg(F.max_by("v", "o").alias("v")).select(
        "x", "y", *[F.col(f"v.{v}").alias(v) for v in values]
    )


def densify(
    raster: DataFrame,
    values: Sequence[str] = LAYERS,
    extent: Extent = CITY_EXTENT,
    cell_size: float = MAP_CELL_DEG,
    fill: float | None = 0.0,
) -> DataFrame:
    """Complete the raster to every grid cell; cells without a row hold ``fill``."""
    width, height = grid_shape(extent, cell_size)
    spark = raster.sparkSession
    grid = spark.range(width * height).select(
        (F.col("id") % width).cast("int").alias("x"), (F.col("id") / width).cast("int").alias("y")
    )
    joined = grid.join(raster.withColumn("_hit", F.lit(True)), on=["x", "y"], how="left")
    return joined.select(
        "x",
        "y",
        *[
            F.when(F.col("_hit").isNull(), F.lit(fill).cast("double")).otherwise(F.col(v)).alias(v)
            for v in values
        ],
    )


def to_layers(dense: DataFrame, values: Sequence[str] = LAYERS) -> DataFrame:
    """Long form: one row per layer and cell, ``layer, x, y, value``."""
    return dense.unpivot(["x", "y"], list(values), "layer", "value").select("layer", "x", "y", "value")


def heatmap_layers(
    scores: DataFrame, extent: Extent = CITY_EXTENT, cell_size: float = MAP_CELL_DEG
) -> DataFrame:
    """Both heatmap layers of scored points, every grid cell included."""
    return to_layers(densify(rasterize(scores, LAYERS, extent, cell_size), LAYERS, extent, cell_size))


def legend_ticks(layers: DataFrame, n: int = 10) -> DataFrame:
    """``n`` evenly spaced ticks from each layer's minimum to its maximum, with integer labels."""
    bounds = layers.groupBy("layer").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ticks = bounds.select("layer", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    step = (F.col("hi") - F.col("lo")) / F.lit(max(n - 1, 1))
    tick = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("i") * step)
    return ticks.select(
        "layer",
        F.col("i").cast("int").alias("i"),
        tick.alias("tick"),
    ).withColumn("label", F.col("tick").try_cast("long").cast("string"))


def normalize_layers(layers: DataFrame) -> DataFrame:
    """Add ``intensity``: each value scaled linearly into [0, 1] over its layer; 0 for a constant layer."""
    bounds = layers.groupBy("layer").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    joined = layers.join(F.broadcast(bounds), on="layer", how="inner")
    scaled = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("_hi") == F.col("_lo"), F.lit(0.0)
    ).otherwise((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return joined.select("layer", "x", "y", "value", scaled.alias("intensity"))
