"""Prepares a raw document corpus for training a language model.

Drops toxic documents, exact copies and near copies, thins out poor text, and packs what is left into
token sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.llm.exact_duplicates import exact_duplicates, text_digest
from transitreach.llm.mixing import label_domains, rate_documents, text_draw
from transitreach.llm.near_duplicates import near_duplicates
from transitreach.llm.packing import pack
from transitreach.llm.tables import documents, keep, labels, save
from transitreach.llm.toxicity import drop_toxic

#: Shares of the tokens that good prose and poor text have after mixing.
TARGETS = {"prose": 0.97, "poor": 0.03}


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples don't mark as toxic."""
    return drop_toxic(docs, labels(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    chosen = exact_duplicates(docs).where("kept").withColumnRenamed("text_sha256", "text_key")
    return keep(docs, chosen, text_digest(F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class linked by 80% or more of their five-word shingles."""
    return keep(docs, near_duplicates(docs).where("kept"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with poor text thinned out to its share in TARGETS; none is repeated, and no prose goes if poor text is scarce."""
    quality = label_domains(labels(spark, data_dir))
    rated = rate_documents(docs, quality, TARGETS, most=1.0, whole="prose")
    return keep(docs, rated.where("copies > 0"), text_draw())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
