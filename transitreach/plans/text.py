"""Word-count jobs over the text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.operators.stats import distinct_words, top_words as top_of
from transitreach.operators.stats import word_count as count_words
from transitreach.sources.files import read_text, write_counts
from transitreach.sources.tables import read_table
from transitreach.sources.workspace import new_work_dir


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text input, one row per line in ``value``."""
    return read_table(spark, data_dir, "input_lines").select("value")


def run_word_count(spark: SparkSession, text: DataFrame, out_path: str) -> DataFrame:
    """Count words and write ``word<TAB>count`` lines; returns the counts read back."""
    write_counts(count_words(text), out_path)
    parts = spark.read.text(out_path)
    split = F.split(F.col("value"), "\t", -1)
    # The count follows the last tab; a word never holds a tab.
    return parts.select(
        F.element_at(split, 1).alias("word"), F.element_at(split, -1).cast("bigint").alias("count")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word, written as text."""
    return run_word_count(spark, lines(spark, data_dir), new_work_dir(spark, "word-count"))


def word_count_of_folder(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Count the words of all text files below a folder; write the counts as text, print the first of them and return all."""
    counts = run_word_count(spark, read_text(spark, in_path), out_path)
    counts.show(truncate=False)
    return counts


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return top_of(count_words(lines(spark, data_dir)), 20)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return distinct_words(lines(spark, data_dir))
