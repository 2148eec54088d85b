"""Streaming word count: a count table kept current after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.functions.text import tokens
from transitreach.sources.tables import SCHEMAS
from transitreach.streaming.tables import BucketedTable

COUNT_SCHEMA = "word string, count bigint"


def run_word_count_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Count words of every landed line file not yet processed; returns the count table.

    The running counts live in the stream's state store; each batch rewrites
    only the buckets of the table that hold words it changed.
    """
    table = BucketedTable(spark, table_dir, COUNT_SCHEMA, key="word")
    lines = (
        spark.readStream.schema(SCHEMAS["input_lines"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def each_batch(changed: DataFrame, epoch: int) -> None:
        changed = changed.select("word", "count").persist()
        table.commit(changed, epoch)
        changed.unpersist()

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()
