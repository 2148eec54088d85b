"""Streaming ingestion of the stop feed.

Records are read incrementally from a landing folder with the fixed record
schema. Each micro-batch goes through the same operators as the batch jobs
and is written under its epoch, so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.operators.ordered import running_max_before
from transitreach.operators.records import extract_stops, quarantine_records
from transitreach.sources.tables import SCHEMAS
from transitreach.streaming.tables import VersionedTable, read_epochs, write_epoch

STOP_ROW_SCHEMA = (
    "landing_id bigint, snapshot_at timestamp, stop_group string, post string, longitude double, latitude double"
)
QUARANTINE_SCHEMA = "landing_id bigint, source_file string, reason string"
COUNT_SCHEMA = "snapshot_at timestamp, records bigint, dropped bigint"
MAX_SCHEMA = "max_snapshot_at timestamp"


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landed stop records as a stream, files taken in landing order."""
    return (
        spark.readStream.schema(SCHEMAS["stop_records"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_stop_feed_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Ingest every landed file not yet processed; returns (stop rows, quarantine) so far.

    Stop rows go to ``out_dir/stops`` and quarantined records, with their
    reason, to ``out_dir/quarantine``.
    """
    stops_root = f"{out_dir.rstrip('/')}/stops"
    quarantine_root = f"{out_dir.rstrip('/')}/quarantine"

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(extract_stops(batch), stops_root, epoch)
        write_epoch(quarantine_records(batch), quarantine_root, epoch)

    query = (
        read_feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return (
        read_epochs(spark, stops_root, STOP_ROW_SCHEMA),
        read_epochs(spark, quarantine_root, QUARANTINE_SCHEMA),
    )


def late_rows(batch: DataFrame, before: object, lateness_days: int = 1) -> DataFrame:
    """Flag each row landed after a row more than ``lateness_days`` newer.

    ``before`` is the largest snapshot_at landed in earlier batches (or
    None). Inside the batch rows are taken in landing order (received_at,
    landing_id), so the rule holds per row whatever the batch boundaries.
    """
    ordered = running_max_before(batch, ["received_at", "landing_id"], "snapshot_at", "_prior")
    prior = F.col("_prior") if before is None else F.greatest(F.col("_prior"), F.lit(before))
    late = F.coalesce(F.col("snapshot_at") < prior - F.expr(f"INTERVAL {int(lateness_days)} DAYS"), F.lit(False))
    return ordered.withColumn("late", late).drop("_prior")


def run_feed_snapshot_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 1,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Count records per snapshot, dropping rows later than the allowed lateness.

    Each batch writes its per-snapshot counts; a snapshot's counts are also
    emitted to ``out_dir/closed`` in the batch where its lateness passes.
    Returns the counts so far: ``snapshot_at, records, dropped``.
    """
    base = out_dir.rstrip("/")
    counts_root, closed_root = f"{base}/counts", f"{base}/closed"
    high = VersionedTable(spark, f"{base}/max", MAX_SCHEMA)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        earlier = [v for v in high.versions() if v < epoch]
        before = None
        if earlier:
            row = high.read(earlier[-1]).first()
            before = row["max_snapshot_at"] if row else None
        flagged = late_rows(batch, before, lateness_days)
        counts = flagged.groupBy("snapshot_at").agg(
            F.count_if(~F.col("late")).alias("records"), F.count_if("late").alias("dropped")
        )
        write_epoch(counts, counts_root, epoch)
        now = batch.agg(F.max("snapshot_at").alias("m")).first()["m"]
        newest = max([t for t in (before, now) if t is not None], default=None)
        high.commit(spark.createDataFrame([(newest,)], MAX_SCHEMA), epoch)
        if newest is not None:
            closed = F.col("snapshot_at") < F.lit(newest) - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
            if before is not None:
                closed = closed & (F.col("snapshot_at") >= F.lit(before) - F.expr(f"INTERVAL {int(lateness_days)} DAYS"))
            totals = read_epochs(spark, counts_root, COUNT_SCHEMA).groupBy("snapshot_at").agg(
                F.sum("records").alias("records"), F.sum("dropped").alias("dropped")
            )
            write_epoch(totals.where(closed), closed_root, epoch)

    query = (
        read_feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return (
        read_epochs(spark, counts_root, COUNT_SCHEMA)
        .groupBy("snapshot_at")
        .agg(F.sum("records").cast("bigint").alias("records"), F.sum("dropped").cast("bigint").alias("dropped"))
    )
