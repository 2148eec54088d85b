"""Stop-feed records: key/value attribute lists to stop rows.

Each landed record carries its attributes as ``array<struct<key, value>>``.
Attributes are looked up inside the array with higher-order functions, so
extraction is a narrow projection: no explode, no shuffle. The long form
(explode, pair by position, pivot) is kept for data without record
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.config import (
    KEY_LATITUDE,
    KEY_LONGITUDE,
    KEY_POST,
    KEY_STOP_GROUP,
    STOP_ATTRIBUTE_KEYS,
)
from transitreach.functions.text import is_blank, parse_decimal
from transitreach.operators.ordered import sequence_rows


def first_value(values: str | Column, key: str) -> Column:
    """Value of the first entry whose key equals ``key`` exactly; null if none."""
    arr = F.col(values) if isinstance(values, str) else values
    return F.get(F.filter(arr, lambda e: e["key"] == F.lit(key)), 0)["value"]


def has_key(values: str | Column, key: str) -> Column:
    """True when some entry's key equals ``key`` exactly (false for a null list)."""
    arr = F.col(values) if isinstance(values, str) else values
    return F.coalesce(F.exists(arr, lambda e: e["key"] == F.lit(key)), F.lit(False))


def quarantine_reason(
    values: str = "values", lon_key: str = KEY_LONGITUDE, lat_key: str = KEY_LATITUDE
) -> Column:
    """Why a record yields no stop, or null when it yields one.

    The first that applies of ``no_values``, ``missing_longitude``,
    ``missing_latitude``, ``bad_longitude`` and ``bad_latitude``.
    """
    arr = F.col(values)
    return (
        F.when(arr.isNull() | (F.size(arr) == 0), F.lit("no_values"))
        .when(~has_key(arr, lon_key), F.lit("missing_longitude"))
        .when(~has_key(arr, lat_key), F.lit("missing_latitude"))
        .when(parse_decimal(first_value(arr, lon_key)).isNull(), F.lit("bad_longitude"))
        .when(parse_decimal(first_value(arr, lat_key)).isNull(), F.lit("bad_latitude"))
    )


def extract_stops(
    records: DataFrame,
    lon_key: str = KEY_LONGITUDE,
    lat_key: str = KEY_LATITUDE,
    keep: Sequence[str] = ("landing_id", "snapshot_at"),
) -> DataFrame:
    """One stop row per record whose first coordinate entries are both valid.

    Columns: ``keep``, stop_group, post, longitude, latitude. stop_group and
    post are the first ``zespol`` and ``slupek`` values as stored.
    """
    arr = F.col("values")
    return records.select(
        *keep,
        first_value(arr, KEY_STOP_GROUP).alias("stop_group"),
        first_value(arr, KEY_POST).alias("post"),
        parse_decimal(first_value(arr, lon_key)).alias("longitude"),
        parse_decimal(first_value(arr, lat_key)).alias("latitude"),
    ).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def quarantine_records(records: DataFrame, keep: Sequence[str] = ("landing_id", "source_file")) -> DataFrame:
    """The records that :func:`extract_stops` leaves out, with their reason."""
    return records.select(*keep, quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def attributes_wide(records: DataFrame, keys: Sequence[str] = STOP_ATTRIBUTE_KEYS) -> DataFrame:
    """One column per attribute key holding its first value as stored."""
    return records.select("landing_id", *[first_value("values", k).alias(k) for k in keys])


def explode_kv(df: DataFrame, col: str = "values") -> DataFrame:
    """One row per attribute: ``…, pos, key, value``. Null and empty lists emit nothing."""
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, F.posexplode(col).alias("pos", "kv")).select(
        *rest, "pos", F.col("kv.key").alias("key"), F.col("kv.value").alias("value")
    )


def filter_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the attribute rows whose key is one of ``keys``."""
    return df.where(F.col("key").isin(list(keys)))


def group_consecutive(df: DataFrame, seq: str = "seq", size: int = 2, group_col: str = "pair_no") -> DataFrame:
    """Label runs of ``size`` consecutive rows: rows 1..size are group 1, and so on."""
    return df.withColumn(group_col, F.floor((F.col(seq) - 1) / size).cast("long") + 1)


def pivot_kv(df: DataFrame, group: Sequence[str], keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Long to wide: per group, one column per key holding its first value in ``order``.

    The keys are passed in, so no job runs to discover them.
    """
    return (
        df.where(F.col("key").isin(list(keys)))
        .groupBy(*group)
        .pivot("key", list(keys))
        .agg(F.min_by("value", order))
    )


def positional_pairs(
    records: DataFrame,
    lon_key: str = KEY_LONGITUDE,
    lat_key: str = KEY_LATITUDE,
    within: str = "snapshot_at",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every coordinate entry of a snapshot and pair entries 2k−1 and 2k.

    Entries are ordered by source_file, landing_id and position in the list.
    Returns one row per entry: ``within, seq, pair_no, landing_id, key, value``.
    """
    entries = filter_keys(
        explode_kv(records.select(within, "source_file", "landing_id", "values")), [lon_key, lat_key]
    )
    numbered = sequence_rows(
        entries, order_by=["source_file", "landing_id", "pos"], within=[within], num_partitions=num_partitions
    )
    return group_consecutive(numbered, "seq", 2, "pair_no").select(
        within, "seq", "pair_no", "landing_id", "key", "value"
    )


def pair_coordinates(
    pairs: DataFrame, lon_key: str = KEY_LONGITUDE, lat_key: str = KEY_LATITUDE, within: str = "snapshot_at"
) -> DataFrame:
    """Stops paired by position: raw ``dlug_geo`` and ``szer_geo`` of each pair."""
    return pivot_kv(pairs, [within, "pair_no"], [lon_key, lat_key], order="seq")


def pairing_drift(
    pairs: DataFrame, lon_key: str = KEY_LONGITUDE, lat_key: str = KEY_LATITUDE, within: str = "snapshot_at"
) -> DataFrame:
    """Per snapshot: pairs, pairs mixing two records, and pairs not holding one of each key."""
    per_pair = pairs.groupBy(within, "pair_no").agg(
        (F.countDistinct("landing_id") > 1).alias("mixed"),
        (
            (F.count_if(F.col("key") == lon_key) != 1) | (F.count_if(F.col("key") == lat_key) != 1)
        ).alias("incomplete"),
    )
    return per_pair.groupBy(within).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("mixed").alias("mixed_pairs"),
        F.count_if("incomplete").alias("incomplete_pairs"),
    )


def key_profile(records: DataFrame) -> DataFrame:
    """Per key: records holding it, entries, records repeating it, null and blank values."""
    entries = explode_kv(records.select("landing_id", "values"))
    per_record = entries.groupBy("landing_id", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & is_blank("value")).alias("blanks"),
    )
    return per_record.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").alias("entries"),
        F.count_if(F.col("n") >= 2).alias("repeated_in_record"),
        F.sum("nulls").alias("null_values"),
        F.sum("blanks").alias("blank_values"),
    )


def dedup_deliveries(records: DataFrame) -> DataFrame:
    """Keep one row per delivered record, the one with the smallest landing_id.

    Deliveries of one record agree on source_file, snapshot_at and the whole
    values list. The aggregate is partial, so replays collapse map-side.
    """
    first = F.min(F.struct("landing_id", "received_at")).alias("first")
    return records.groupBy("source_file", "snapshot_at", "values").agg(first).select(
        F.col("first.landing_id").alias("landing_id"),
        "source_file",
        "snapshot_at",
        F.col("first.received_at").alias("received_at"),
        "values",
    )
