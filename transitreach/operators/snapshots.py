"""Stop-feed snapshots: post states, the current stop table, versions and changes.

A post is ``(stop_group, post)``. Its state in a snapshot is the stop row
with the smallest landing_id there. Windows partition by post, so no window
holds more rows than there are snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POST_KEYS = ("stop_group", "post")


def post_states(stops: DataFrame) -> DataFrame:
    """One row per snapshot and post: the stop row with the smallest landing_id.

    Input: stop rows with ``landing_id, snapshot_at, stop_group, post,
    longitude, latitude``. Rows without a group or post are left out.
    """
    # landing_id is unique, so min_by picks exactly one row; unlike min over a
    # struct, these aggregates run as a hash aggregate.
    return (
        stops.where(F.col("stop_group").isNotNull() & F.col("post").isNotNull())
        .groupBy("snapshot_at", *POST_KEYS)
        .agg(
            F.min_by("longitude", "landing_id").alias("longitude"),
            F.min_by("latitude", "landing_id").alias("latitude"),
            F.min("landing_id").alias("landing_id"),
        )
        .select(*POST_KEYS, "longitude", "latitude", "snapshot_at", "landing_id")
    )


def snapshot_index(records: DataFrame) -> DataFrame:
    """The distinct snapshots of the feed, numbered 1..n in time order: ``snapshot_at, idx``.

    There is one row per feed delivery, so the numbering window is small.
    """
    snaps = records.select("snapshot_at").where(F.col("snapshot_at").isNotNull()).distinct()
    return snaps.withColumn("idx", F.row_number().over(Window.orderBy("snapshot_at")))


def latest_states(states: DataFrame, records: DataFrame) -> DataFrame:
    """The post states of the latest snapshot of the whole feed: the current stops."""
    latest = records.agg(F.max("snapshot_at").alias("snapshot_at"))
    return states.join(F.broadcast(latest), on="snapshot_at", how="left_semi")


def merge_keyed(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Merge a complete new version into a keyed table, returning every key with its action.

    Keys only in ``incoming`` are ``insert``; keys only in ``current`` are
    ``delete``; keys in both are ``update`` when a ``compare`` column differs
    (null-safe) and ``keep`` otherwise. The merged table is the rows whose
    action is not ``delete``, holding the incoming values.
    """
    keys = list(keys)
    cur = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare], F.lit(True).alias("_in_old"))
    new_cols = [c for c in incoming.columns if c not in keys]
    inc = incoming.select(*keys, *new_cols, F.lit(True).alias("_in_new"))
    joined = cur.join(inc, on=keys, how="full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_old_{c}").eqNullSafe(F.col(c))
    action = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(same, F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*keys, *new_cols, action.alias("action"))


def stop_versions(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which a post keeps one position.

    Returns ``stop_group, post, longitude, latitude, valid_from, valid_to``;
    ``valid_to`` is the snapshot right after the run, null when the run
    reaches the latest snapshot. A post that returns after an absence starts a
    new version.
    """
    s = states.join(snapshots, on="snapshot_at", how="inner")
    w = Window.partitionBy(*POST_KEYS).orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    moved = (F.lag("longitude").over(w) != F.col("longitude")) | (F.lag("latitude").over(w) != F.col("latitude"))
    starts = s.withColumn(
        "_new", F.when(prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | moved, 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy(*POST_KEYS, "_version").agg(
        F.min_by("longitude", "idx").alias("longitude"),
        F.min_by("latitude", "idx").alias("latitude"),
        F.min("snapshot_at").alias("valid_from"),
        F.max("idx").alias("_last"),
    )
    after = snapshots.select((F.col("idx") - 1).alias("_last"), F.col("snapshot_at").alias("valid_to"))
    return runs.join(after, on="_last", how="left").select(
        *POST_KEYS, "longitude", "latitude", "valid_from", "valid_to"
    )


def snapshot_changes(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot, posts added, removed, moved and unchanged against the previous one.

    The first snapshot compares with an empty state. Every snapshot appears,
    with zeros where nothing happened.
    """
    s = states.join(snapshots, on="snapshot_at", how="inner")
    w = Window.partitionBy(*POST_KEYS).orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    next_idx = F.lead("idx").over(w)
    same_pos = (F.lag("longitude").over(w) == F.col("longitude")) & (F.lag("latitude").over(w) == F.col("latitude"))
    was_there = prev_idx.isNotNull() & (prev_idx == F.col("idx") - 1)
    events = s.select(
        "idx",
        F.when(~was_there, "added").when(same_pos, "unchanged").otherwise("moved").alias("kind"),
        (next_idx.isNull() | (next_idx != F.col("idx") + 1)).alias("_gone_next"),
    )
    # A post missing from the next snapshot is removed there, if that snapshot exists.
    removals = (
        events.where("_gone_next")
        .select((F.col("idx") + 1).alias("idx"), F.lit("removed").alias("kind"))
        .join(snapshots.select("idx"), on="idx", how="left_semi")
    )
    all_events = events.select("idx", "kind").unionByName(removals)
    counts = all_events.groupBy("idx").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("added", "removed", "moved", "unchanged")]
    )
    return snapshots.join(counts, on="idx", how="left").select(
        "snapshot_at", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("added", "removed", "moved", "unchanged")]
    )
