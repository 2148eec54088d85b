"""Distributions and text counts: histograms, class counts, quantiles, words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.functions.text import tokens
from transitreach.sources.workspace import write_and_read


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``.

    Bins run from the minimum to the maximum (widened by ±0.5 when they are
    equal); the last bin also holds the maximum. Every bin appears, empty
    ones with ``n = 0`` and a null ``log10_n``. No rows when there are no
    values. Returns ``bin, lo, hi, n, log10_n``.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    # The bounds and the bins each read the values: compute them once.
    vals = write_and_read(vals, "histogram-values")
    # The bounds are scalar subqueries: computed once, then inlined as constants.
    mn = vals.agg(F.min("v")).scalar()
    mx = vals.agg(F.max("v")).scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / F.lit(bins)
    binned = vals.select(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(mn.isNotNull())
    return all_bins.join(counts, on="bin", how="left").select(
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.log10(F.col("n"))).alias("log10_n"),
    )


def class_frequency(df: DataFrame, col: str = "population", unit: float = 5.0, classes: int = 10) -> DataFrame:
    """Rows per class ``trunc(value / unit − 1)``; every class 0..classes−1 appears."""
    cls = (F.col(col) / F.lit(unit) - 1).try_cast("int")
    counts = df.select(cls.alias("class")).groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    all_classes = df.sparkSession.range(classes).select(F.col("id").cast("int").alias("class"))
    return all_classes.join(counts, on="class", how="left").select(
        "class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def area_per_cell(cells: DataFrame, area: float) -> DataFrame:
    """One row: the number of cells and ``area / cells`` (null when there are none)."""
    return cells.agg(F.count(F.lit(1)).alias("cells")).select(
        "cells", F.try_divide(F.lit(float(area)), F.col("cells").cast("double")).alias("area_per_cell")
    )


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of the rows); no rows without values."""
    vals = df.where(F.col(col).isNotNull())
    agg = vals.agg(
        F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("vs"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.inline(F.arrays_zip(q_arr.alias("q"), F.col("vs").alias("value"))))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every whitespace-separated token; combines map-side before the shuffle."""
    words = lines.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by the word in code point order, ranked 1..n."""
    order = [F.col("count").desc(), F.col("word").asc()]
    return (
        counts.orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "word", "count")
    )


def distinct_words(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative error about ``rsd``)."""
    words = lines.select(F.explode(tokens(col)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))
