"""Sources and sinks: landed tables, files, PNG decoding and the work folder."""

from transitreach.sources.files import (
    as_points,
    export_nested_points,
    nested_points,
    read_binary,
    read_json,
    read_kv_records,
    read_text,
    write_counts,
    write_json,
    write_json_single,
    write_parquet,
)
from transitreach.sources.tables import read_table, table_path
from transitreach.sources.workspace import checkpoint_root, new_work_dir

__all__ = [
    "as_points",
    "checkpoint_root",
    "export_nested_points",
    "nested_points",
    "new_work_dir",
    "read_binary",
    "read_json",
    "read_kv_records",
    "read_table",
    "read_text",
    "table_path",
    "write_counts",
    "write_json",
    "write_json_single",
    "write_parquet",
]
