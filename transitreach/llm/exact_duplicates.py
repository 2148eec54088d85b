"""Exact duplicates, with frequent texts settled before the shuffle.

A text copied into a third of all rows would land in one task if all rows were
grouped by text. Misra-Gries summaries, one per partition and then added up, name
every digest that may be that frequent. Their winners are counted exactly with
partial sums and broadcast, so those rows never shuffle; the rest are grouped as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitreach.llm.tables import save
from transitreach.llm.text_statistics import BLANKS, without

#: Counters of a summary. A digest in more than a 512th of all rows can't be missed.
COUNTERS = 1024


def frequent_digests(digests: DataFrame) -> DataFrame:
    """At most COUNTERS values of `digest`, among them every one in over 2 / COUNTERS of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        for batch in batches:
            for found in pc.value_counts(batch.column("digest")).to_pylist():
                counters[found["values"]] = counters.get(found["values"], 0) + found["counts"]
            if len(counters) > COUNTERS:
                least = sorted(counters.values(), reverse=True)[COUNTERS]
                counters = {digest: n - least for digest, n in counters.items() if n > least}
        yield pa.RecordBatch.from_arrays(
            [pa.array(counters.keys(), pa.string()), pa.array(counters.values(), pa.int64())], ["digest", "n"]
        )

    summaries = digests.select("digest").mapInArrow(summarise, "digest string, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(COUNTERS).select("digest")


def text_digest(text: Column) -> Column:
    """What equal texts have in common: the SHA-256 of their characters but for blanks."""
    return F.sha2(without(text, BLANKS).cast("binary"), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for blanks, and name the row of each group that stays.

    Returns `(doc_id, keep_id, group_size, kept, text_sha256)` for every input row. The
    text with the most code points stays, and among those the smallest doc_id. A row without doc_id stays only if its whole
    group has none. A null text equals an empty one. Only `doc_id` and `text` are read; rows that repeat the doc_id that stays,
    or the lack of one, all count as kept.
    """
    digests = save(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.struct(
                F.isnull("doc_id").alias("unnamed"),
                (-F.coalesce(F.char_length("text"), F.lit(0))).alias("shortness"),
                F.col("doc_id").alias("keep_id"),
            ).alias("rank"),
        ),
        "digests",
    )
    group = (F.min("rank").alias("winner"), F.count("*").alias("group_size"))
    frequent = save(frequent_digests(digests), "frequent")
    winners = F.broadcast(digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*group))
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti")
    same_text = Window.partitionBy("digest")
    labelled = digests.join(winners, "digest").unionByName(
        rest.select("*", *(part.over(same_text).alias(name) for part, name in ((F.min("rank"), "winner"), (F.count("*"), "group_size"))))
    )
    return labelled.select(
        "doc_id",
        F.col("winner.keep_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("winner.keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
