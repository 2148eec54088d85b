"""A histogram computes its values once, however often it reads them."""

from __future__ import annotations

from transitreach.operators.stats import histogram


def test_histogram_computes_its_values_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def values(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame.astype(float)

    bins = histogram(spark.range(100).mapInPandas(values, "id double"), "id").collect()
    assert [row["n"] for row in bins] == [10] * 10
    assert computed.value == 100
