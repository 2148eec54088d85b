"""Inputs and outputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitreach.operators.records import extract_stops
from transitreach.operators.snapshots import latest_states, post_states
from transitreach.sources.files import write_json, write_json_single, write_parquet
from transitreach.sources.tables import read_table
from transitreach.sources.workspace import new_work_dir


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed stop feed, read with its fixed schema."""
    return read_table(spark, data_dir, "stop_records")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population points with schema ``population int, longitude double, latitude double``."""
    return read_table(spark, data_dir, "population_points")


def current_stops_of(recs: DataFrame) -> DataFrame:
    """The current stop table: each post of the latest snapshot, at its first-landed row."""
    return latest_states(post_states(extract_stops(recs)), recs)


def scoring_stops(recs: DataFrame) -> DataFrame:
    """Current stops narrowed to the columns the pairing needs."""
    return current_stops_of(recs).select("stop_group", "post", "longitude", "latitude")


def written_parquet(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (under the work folder unless ``path`` is given) and read it back."""
    spark = df.sparkSession
    target = path or new_work_dir(spark, name)
    write_parquet(df, target)
    return spark.read.parquet(target)


def written_json(
    df: DataFrame, name: str, schema: str, single: bool = False, path: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with ``schema``."""
    spark = df.sparkSession
    target = path or new_work_dir(spark, name)
    if single:
        write_json_single(df, target)
    else:
        write_json(df, target, partition_by)
    return spark.read.schema(schema).json(target)
