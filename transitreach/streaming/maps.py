"""Turn map files into population points as they land, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.operators import raster
from transitreach.sources import png
from transitreach.sources.tables import SCHEMAS
from transitreach.sources.workspace import checkpoint
from transitreach.streaming.tables import read_epochs, write_epoch

POINTS_SCHEMA = "image_id string, population int, longitude double, latitude double"
FAILURE_SCHEMA = "image_id string, file_name string, reason string"
# Files taken in at once: the tasks share them out, and the fixed cost of a micro-batch is paid once for all.
FILES_PER_BATCH = 256


def run_density_files_stream(
    spark: SparkSession,
    landing_dir: str,
    extents: DataFrame,
    palette: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process every landed map file not yet seen; returns the points appended so far.

    Each landed file holds whole map files (``image_id, file_name, content,
    modified_at``). Points go to ``out_dir/points`` as JSON Lines and files
    that cannot be decoded to ``out_dir/undecodable``.
    """
    base = out_dir.rstrip("/")
    entries = raster.palette_entries(palette)
    ext = checkpoint(extents)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        lines = checkpoint(png.decode_scan_lines(batch))
        write_epoch(png.decode_failures(lines), f"{base}/undecodable", epoch)
        pixels = png.scan_lines_to_pixels(lines)
        levels = pixels.withColumn("level", raster.nearest_level(entries).cast("int")).select(
            "image_id", "px", "py", "level"
        )
        write_epoch(raster.density_points(levels, ext), f"{base}/points", epoch, fmt="json")

    query = (
        spark.readStream.schema(SCHEMAS["map_images"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_epochs(spark, f"{base}/points", POINTS_SCHEMA, fmt="json").select(
        "image_id", F.col("population").cast("int").alias("population"), "longitude", "latitude"
    )
