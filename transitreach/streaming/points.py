"""Score population points as they arrive, keeping an upserted score table.

Identical point rows merge across batches: a state table holds each point's
multiplicity, and only the points touched by a batch are re-scored against
the current stops. Both tables are versioned per batch, so a replayed batch
rebuilds the same version and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.operators import spatial as sp
from transitreach.operators.blocks import scoring_pairs
from transitreach.operators.scoring import score_points, score_report
from transitreach.sources.files import SCORE_SCHEMA
from transitreach.sources.tables import SCHEMAS
from transitreach.sources.workspace import checkpoint
from transitreach.streaming.tables import VersionedTable, upsert, write_epoch

STATE_SCHEMA = "pk string, population int, longitude double, latitude double, m bigint"
SCORED_SCHEMA = "pk string, " + SCORE_SCHEMA
QUARANTINE_SCHEMA = "population int, longitude double, latitude double, reason string"


def run_points_stream_scoring(
    spark: SparkSession,
    landing_dir: str,
    stops: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Score every landed point file not yet processed; returns the scored-point table.

    ``stops`` are the current stops (stop_group, post, longitude, latitude).
    Invalid point rows go, with their reason, to ``out_dir/quarantine``.
    """
    base = out_dir.rstrip("/")
    state = VersionedTable(spark, f"{base}/multiplicity", STATE_SCHEMA)
    scored = VersionedTable(spark, f"{base}/scores", SCORED_SCHEMA)
    stop_table = checkpoint(stops.select("stop_group", "post", "longitude", "latitude"))

    def previous(table: VersionedTable, epoch: int) -> DataFrame:
        earlier = [v for v in table.versions() if v < epoch]
        return table.read(earlier[-1]) if earlier else spark.createDataFrame([], table.schema)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        bad = batch.where(
            F.col("population").isNull() | ~sp.is_finite("longitude") | ~sp.is_finite("latitude")
        ).select(
            "population", "longitude", "latitude",
            F.when(F.col("population").isNull(), "null_population").otherwise("bad_coordinates").alias("reason"),
        )
        write_epoch(bad, f"{base}/quarantine", epoch)
        arrived = sp.distinct_points(batch)
        old_state = previous(state, epoch)
        merged = (
            arrived.alias("a")
            .join(old_state.alias("o"), on="pk", how="left")
            .select(
                "pk",
                F.col("a.population").alias("population"),
                F.col("a.longitude").alias("longitude"),
                F.col("a.latitude").alias("latitude"),
                (F.col("a.m") + F.coalesce(F.col("o.m"), F.lit(0))).alias("m"),
            )
        )
        new_state = state.commit(upsert(old_state, merged, ["pk"]), epoch)
        touched = new_state.join(arrived.select("pk"), on="pk", how="left_semi").withColumn(
            "ph", F.xxhash64("pk")
        )
        pairs = scoring_pairs(touched, stop_table, ring=0)
        fresh = score_report(score_points(pairs), extra=("pk",))
        scored.commit(upsert(previous(scored, epoch), fresh, ["pk"], deleted=arrived), epoch)

    query = (
        spark.readStream.schema(SCHEMAS["population_points"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scored.read().drop("pk")

