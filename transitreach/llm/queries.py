"""The jobs over the `documents`, `labels` and `conversations` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.llm.chat import rotate_perspectives
from transitreach.llm.exact_duplicates import exact_duplicates
from transitreach.llm.language_model import score_texts
from transitreach.llm.mixing import DOMAIN_TARGETS, label_domains, mix_to_targets
from transitreach.llm.near_duplicates import near_duplicates
from transitreach.llm.packing import pack
from transitreach.llm.periodic_runs import periodic_runs
from transitreach.llm.quality_rules import apply_quality_rules
from transitreach.llm.ranked_search import ranked_search
from transitreach.llm.repeated_passages import remove_repeats
from transitreach.llm.similar_vectors import similar_vectors
from transitreach.llm.tables import documents, labels
from transitreach.llm.token_counts import token_counts
from transitreach.llm.toxicity import score_toxicity


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by 80% or more of their two-word shingles."""
    return near_duplicates(documents(spark, data_dir), shingle_words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences, with a checksum of its ids."""
    return pack(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return token_counts(documents(spark, data_dir)).withColumn("over_limit", F.col("n_tokens") > 1024)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_duplicates(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents, and whether the learned rules keep them."""
    return apply_quality_rules(documents(spark, data_dir), labels(spark, data_dir))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates under which good prose makes 87% of all tokens, poor text 8% and toxic text 5%."""
    return mix_to_targets(documents(spark, data_dir), label_domains(labels(spark, data_dir)), DOMAIN_TARGETS)


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training example from each participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by a checksum of their ids, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = score_toxicity(documents(spark, data_dir), labels(spark, data_dir).where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh of them, by a checksum of their ids, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(documents(spark, data_dir), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated passages of 200 bytes or more, and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of embeddings linked by a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in each text, the one that repeats most often, and digests of all runs and of the collapsed text."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")

    def more_often(best: Column, run: Column) -> Column:
        better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(better, run).otherwise(best)

    found = periodic_runs(docs).withColumn("best", F.reduce("runs", none, more_often))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
