"""The whole chain for the city: density map → points, feed → stops, scores, heatmaps.

Stages run in order and each reads what the previous one wrote, so a failed
stage stops the later ones and every output stays on disk for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.config import CITY_MAP_ID
from transitreach.operators import raster
from transitreach.operators.heatmap import heatmap_layers
from transitreach.plans.common import records, scoring_stops, written_json, written_parquet
from transitreach.plans.density import extents, pixel_levels_of
from transitreach.plans.scoring import score
from transitreach.sources.files import POINT_SCHEMA, SCORE_SCHEMA
from transitreach.sources.workspace import new_work_dir


def run_city_job(spark: SparkSession, data_dir: str, out_dir: str, image_id: str = CITY_MAP_ID) -> DataFrame:
    """Run density, scoring and maps for one map, writing each stage under ``out_dir``.

    ``points/`` holds the population points as JSON Lines, ``scores/`` the
    scores as one JSON Lines file and ``layers/`` both heatmap layers.
    """
    base = out_dir.rstrip("/")
    levels = pixel_levels_of(spark, data_dir).where(F.col("image_id") == image_id)
    city_extent = extents(spark, data_dir).where(F.col("image_id") == image_id)
    pts = raster.density_points(levels, city_extent).select("population", "longitude", "latitude")
    pts = written_json(pts, "points", POINT_SCHEMA, path=f"{base}/points")
    scores = score(pts, scoring_stops(records(spark, data_dir)), ring=0)
    scores = written_json(scores, "scores", SCORE_SCHEMA, single=True, path=f"{base}/scores")
    return written_parquet(heatmap_layers(scores), "layers", path=f"{base}/layers")


def city_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two heatmap layers of the city, computed from its density map and the stop feed."""
    return run_city_job(spark, data_dir, new_work_dir(spark, "city"))
