"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.sources.workspace import new_work_dir


def save(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the session's checkpoint folder and read it back, which cuts its lineage."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `labels` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def keep(docs: DataFrame, chosen: DataFrame, text_key: Column | None = None) -> DataFrame:
    """The documents, with all their columns, whose doc_id is in `chosen`.

    Documents without a doc_id are told apart by `text_key`, an expression over their columns that `chosen` has as a
    column `text_key`. Without it they all stay.
    """
    named = docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    unnamed = docs.where("doc_id is null")
    if text_key is not None:
        name = "_".join(["chosen", *docs.columns])  # no column of the documents has this name
        keys = chosen.where("doc_id is null").select(F.col("text_key").alias(name)).distinct()
        unnamed = unnamed.join(keys, text_key == keys[name], "left_semi")
    return named.union(unnamed)
