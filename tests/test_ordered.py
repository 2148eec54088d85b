"""Row numbers and running maxima over more rows than Spark samples for its partition bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitreach.operators.ordered import running_max_before, sequence_rows

ROWS = 60_000


@pytest.mark.parametrize("partitions", [8, 16, 200])
def test_numbers_are_gapless_and_in_order(spark, partitions):
    rows = spark.range(ROWS).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 3).alias("part"), F.repeat(F.lit("x"), 50).alias("other")
    )
    numbered = sequence_rows(rows, ["key"], within=["part"], num_partitions=partitions)
    found = numbered.select("part", "key", "seq").toPandas().sort_values(["part", "key"])
    assert len(found) == ROWS
    assert (found["seq"] == found.groupby("part").cumcount() + 1).all()


def test_running_maximum_covers_all_earlier_rows(spark):
    rows = spark.range(ROWS).select(F.xxhash64("id").alias("key"), F.hash("id").alias("value"))
    found = running_max_before(rows, ["key"], "value", num_partitions=16).toPandas().sort_values("key")
    expected = found["value"].cummax().shift()
    assert len(found) == ROWS
    assert (found["max_before"].iloc[1:] == expected.iloc[1:]).all() and found["max_before"].isna().iloc[0]
