"""Row numbering over a total order without a single-partition window.

Rows are range-partitioned on the order key, sorted inside each partition and
written once with their partition and position: Spark samples the partition bounds anew
for every use of a range partitioning, so two uses of the plan may cut it differently. Each row's position inside its partition plus the row counts of
all earlier partitions gives its number. Only one row per (partition, group)
is combined on the side, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.sources.workspace import write_and_read

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sequence_rows(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    seq_col: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order, restarting for each ``within`` group.

    ``order_by`` together with ``within`` must be a total order (unique per
    row) for the numbering to be deterministic. ``within`` should have few
    distinct values (snapshots, files): the per-partition offsets table has at
    most one row per partition and group boundary and is broadcast.
    """
    keys = [*within, *order_by]
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PART_SHIFT)
    )
    tagged = write_and_read(tagged, "numbered")
    counts = tagged.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *within, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(F.broadcast(offsets), on=["_part", *within], how="inner")
    return joined.withColumn(seq_col, F.col("_offset") + F.col("_idx") - F.col("_first") + 1).drop(
        "_part", "_idx", "_first", "_offset"
    )


def running_max_before(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    out_col: str = "max_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the largest ``value`` among all rows strictly earlier in ``order_by`` order.

    Rows are range-partitioned on the order; each partition takes the
    maxima of all earlier partitions (one row per partition, broadcast) and
    its own running maximum. Null for the first row.
    """
    n = _partitions(df, num_partitions)
    tagged = write_and_read(df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()), "ordered")
    part_max = tagged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select("_part", F.max("_pmax").over(earlier_parts).alias("_carry"))
    earlier_rows = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    inner = tagged.withColumn("_inner", F.max(value).over(earlier_rows))
    return (
        inner.join(F.broadcast(carry), on="_part", how="left")
        .withColumn(out_col, F.greatest("_inner", "_carry"))
        .drop("_part", "_inner", "_carry")
    )
