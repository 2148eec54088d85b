"""Readers for the landed input tables, each with its fixed schema.

Reading with an explicit schema avoids schema inference jobs and lets Spark
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "map_pixels": "image_id string, px int, py int, r int, g int, b int, a int",
    "map_extents": (
        "image_id string, left_lon double, right_lon double, top_lat double, bottom_lat double, "
        "total_population bigint, source string, captured_on date"
    ),
    "map_images": "image_id string, file_name string, content binary, modified_at timestamp",
    "palette_colors": "position int, level int, r int, g int, b int",
    "population_points": "population int, longitude double, latitude double",
    "stop_records": (
        "landing_id bigint, source_file string, snapshot_at timestamp, received_at timestamp, "
        "values array<struct<key:string,value:string>>"
    ),
    "stop_calls": "call_id bigint, trip_id bigint, line string, day_type string, stop_group string, post string, departs_s int",
    "input_lines": "file_name string, line_no bigint, value string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
