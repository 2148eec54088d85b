"""Map jobs: scored points to heatmap layers, legends and intensities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitreach.operators.heatmap import heatmap_layers as layers_of
from transitreach.operators.heatmap import legend_ticks, normalize_layers
from transitreach.plans.common import written_parquet
from transitreach.plans.scoring import run_scoring_job


def run_map_job(scores: DataFrame, out_path: str | None = None) -> DataFrame:
    """Rasterise scores into the score and nearest-distance layers and write them."""
    return written_parquet(layers_of(scores), "heatmap-layers", path=out_path)


def heatmap_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both heatmap layers of the own-cell scores, read from the scoring job's output."""
    return run_map_job(run_scoring_job(spark, data_dir, ring=0))


def heatmap_layers_ring1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both heatmap layers of the nine-cell scores."""
    return run_map_job(run_scoring_job(spark, data_dir, ring=1))


def heatmap_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten legend ticks with integer labels per layer."""
    return legend_ticks(heatmap_layers(spark, data_dir), 10)


def heatmap_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer scaled linearly to [0, 1] for colouring."""
    return normalize_layers(heatmap_layers(spark, data_dir))
