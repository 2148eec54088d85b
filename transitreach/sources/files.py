"""File sources and sinks: whole files, JSON Lines, plain text.

Readers take explicit schemas so that no inference job runs. Writers
overwrite their target folder; the single-file writer shuffles into one
partition only at the very end, so every earlier stage stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_SCHEMA = "population int, longitude double, latitude double"
SCORE_SCHEMA = (
    "population bigint, longitude double, latitude double, `0_100_stops` bigint, "
    "`100_1000_stops` bigint, `1000_2000_stops` bigint, score bigint, avg_3_distances double"
)
KV_RECORD_SCHEMA = "values array<struct<key:string,value:string>>"

# Most lines of a compressed part file, which a single task has to read.
MOST_LINES_A_FILE = 5_000_000


def read_binary(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` as one row: ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON Lines files; pass ``schema`` to skip the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_kv_records(spark: SparkSession, path: str, schema: str = KV_RECORD_SCHEMA) -> DataFrame:
    """Stop records given as key/value attribute lists, read with a fixed schema."""
    return spark.read.schema(schema).json(path)


def as_points(df: DataFrame) -> DataFrame:
    """Give rows the population point schema (int population, double position)."""
    return df.select(
        F.col("population").cast("int").alias("population"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def write_json(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Overwrite ``path`` with gzipped JSON Lines part files, in one folder per value of ``partition_by`` if given.

    Spark's readers unpack them by themselves. Positions as text take several times the space unpacked.
    """
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.option("compression", "gzip").option("maxRecordsPerFile", MOST_LINES_A_FILE).json(path)
    return path


def write_json_single(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with JSON Lines in a single part file."""
    df.repartition(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def nested_points(df: DataFrame) -> DataFrame:
    """Reshape points into ``coordinates {lon, lat}`` records with a double population."""
    extra = [c for c in df.columns if c not in ("population", "longitude", "latitude")]
    return df.select(
        *extra,
        F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).alias("coordinates"),
        F.col("population").cast("double").alias("population"),
    )


def export_nested_points(df: DataFrame, path: str) -> str:
    """Write points as ``{coordinates: {lon, lat}, population}`` JSON Lines records."""
    return write_json(nested_points(df).select("coordinates", "population"), path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every text file in a folder and its subfolders, one row per line in column ``value``."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def write_counts(df: DataFrame, path: str, key: str = "word", count: str = "count") -> str:
    """Write ``key<TAB>count`` lines as text files."""
    df.select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with a Parquet table."""
    df.write.mode("overwrite").parquet(path)
    return path
