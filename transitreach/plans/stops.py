"""Stop-feed jobs: extraction, quarantine, dedup, profiles, current table and history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.functions.geo import register_sql
from transitreach.operators import records as rec
from transitreach.operators.snapshots import (
    POST_KEYS,
    merge_keyed,
    post_states,
    snapshot_changes as change_counts,
    snapshot_index,
    stop_versions,
)
from transitreach.plans.common import current_stops_of, records, written_parquet
from transitreach.sources.workspace import new_work_dir

STOP_COLUMNS = ("landing_id", "snapshot_at", "stop_group", "post", "longitude", "latitude")


def stop_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate pair per landed record, taken from its own attribute list.

    Records whose first longitude or latitude entry is missing or not a finite
    decimal are dropped without failing the job (see stop_record_quarantine).
    """
    return rec.extract_stops(records(spark, data_dir))


def stop_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that give no stop, with the reason; written as a table."""
    return written_parquet(rec.quarantine_records(records(spark, data_dir)), "stop-quarantine")


def stop_extraction_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates paired by position across each snapshot, for feeds without record boundaries.

    A record missing one key shifts every later pair of its snapshot.
    """
    pairs = rec.positional_pairs(records(spark, data_dir))
    return rec.pair_coordinates(pairs).select(
        "snapshot_at", F.col("pair_no").cast("bigint").alias("pair_no"), "dlug_geo", "szer_geo"
    )


def pairing_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, how many positional pairs mix records or miss a coordinate."""
    return rec.pairing_drift(rec.positional_pairs(records(spark, data_dir)))


def stop_attributes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with one column per known attribute (its first value as stored)."""
    return rec.attributes_wide(records(spark, data_dir))


def stop_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each key appears, repeats inside a record, or carries null or blank values."""
    return rec.key_profile(records(spark, data_dir))


def stop_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without replayed deliveries; written as a table."""
    return written_parquet(rec.dedup_deliveries(records(spark, data_dir)), "stop-feed-dedup")


def build_current_stops(spark: SparkSession, recs: DataFrame, table_dir: str) -> DataFrame:
    """Merge the feed's snapshots, in time order, into a stop table keyed by post.

    Each snapshot inserts new posts, updates moved ones and deletes posts it
    no longer lists. Every merged version is written under ``table_dir`` as
    ``version=<n>``, which also cuts the lineage between snapshots. Returns
    the final version.
    """
    states = post_states(rec.extract_stops(recs))
    snaps = snapshot_index(recs)
    # One row per feed snapshot: a short list of timestamps.
    order = [r["snapshot_at"] for r in snaps.orderBy("idx").select("snapshot_at").collect()]
    empty = states.limit(0).select(*POST_KEYS, "longitude", "latitude", "snapshot_at", "landing_id")
    current = empty
    for n, snap in enumerate(order, start=1):
        incoming = states.where(F.col("snapshot_at") == F.lit(snap))
        merged = merge_keyed(current, incoming, POST_KEYS, ("longitude", "latitude"))
        table = merged.where(F.col("action") != "delete").drop("action")
        target = f"{table_dir.rstrip('/')}/version={n}"
        table.write.mode("overwrite").parquet(target)
        current = spark.read.parquet(target)
    return current


def current_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stop table, built by merging every snapshot in order and written as a table."""
    table_dir = new_work_dir(spark, "current-stops")
    return build_current_stops(spark, records(spark, data_dir), table_dir).select(
        *POST_KEYS, "longitude", "latitude", "snapshot_at", "landing_id"
    )


def stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every post with validity intervals; written as a table."""
    recs = records(spark, data_dir)
    versions = stop_versions(post_states(rec.extract_stops(recs)), snapshot_index(recs))
    return written_parquet(versions, "stop-history")


def stop_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far posts moved between consecutive versions, measured by the SQL function
    ``haversine_udf`` registered for this session."""
    recs = records(spark, data_dir)
    versions = stop_versions(post_states(rec.extract_stops(recs)), snapshot_index(recs))
    fn = register_sql(spark)
    view = f"stop_versions_{uuid.uuid4().hex[:12]}"
    versions.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT stop_group, post, valid_from AS snapshot_at,
               {fn}(prev_longitude, prev_latitude, longitude, latitude) AS moved_m
        FROM (
          SELECT *,
                 lag(valid_to) OVER (PARTITION BY stop_group, post ORDER BY valid_from) AS prev_valid_to,
                 lag(longitude) OVER (PARTITION BY stop_group, post ORDER BY valid_from) AS prev_longitude,
                 lag(latitude) OVER (PARTITION BY stop_group, post ORDER BY valid_from) AS prev_latitude
          FROM {view}
        )
        WHERE prev_valid_to = valid_from
        """
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, posts added, removed, moved and unchanged against the previous one."""
    recs = records(spark, data_dir)
    return change_counts(post_states(rec.extract_stops(recs)), snapshot_index(recs))


def duplicate_stop_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations shared by two or more current posts; each post counts in scoring."""
    cur = current_stops_of(records(spark, data_dir))
    return (
        cur.groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("posts"))
        .where(F.col("posts") >= 2)
    )
