"""Ranked lexical search of a few query texts over all documents, scored once per bag of words.

A query can only see its own terms, so every document is cut down to the terms of the queries: a bag of term
counts, and a length norm. Documents equal in both have equal scores for every query. Each such class is scored once,
and its members, by ascending doc_id, stand in the places it has won.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitreach.llm.tables import save

#: Cells of the table of query terms by queries that goes to the workers at once; more queries are searched in several blocks.
BLOCK_CELLS = 4_000_000
#: Cells of the table of documents by terms that a task scores at once.
SCORED_CELLS = 4_000_000
#: Longest query, in terms, whose scores are exact in double precision.
DOUBLE_TERMS = 200_000

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_TO_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B)))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text, with A-Z lower-cased."""
    return (text or b"").translate(_TO_TERMS).split()


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The `top` highest-scoring documents of each query: `(item_id, rank, doc_id, score)`.

    `queries` has `(item_id, text)`, `docs` has `(doc_id, text)`; other columns are ignored. With N documents that have
    terms, L terms in all of them, and df documents holding a term, its weight is floor(1000 ln((2N + 2) / (2df + 1))).
    A document of n terms has the norm m = 75 + 25nN div L, and scores the sum, over the query's terms with repeats, of
    weight * (10^9 tf div (1000 tf + 12m)). Only scores above 0 count. Equal scores rank by ascending doc_id, rows
    without doc_id last. A null or blank text has no terms, so it neither finds nor is found. Repeated rows of `docs` each
    count; rows of `queries` that repeat an item_id are one query of all their terms.
    """
    found = [_search_block(docs, *block, top) for block in _query_blocks(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int], dict[bytes, int], list[tuple[int, int]]]]:
    """Queries in blocks of bounded size: their ids, the number of each term, and (term, query) for every occurrence."""
    items: list[int] = []
    numbers: dict[bytes, int] = {}
    uses: list[tuple[int, int]] = []
    for row in queries.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text")).orderBy("item_id").toLocalIterator():
        if not items or items[-1] != row["item_id"]:
            if (len(items) + 1) * len(numbers) > BLOCK_CELLS:
                yield items, numbers, uses
                items, numbers, uses = [], {}, []
            items.append(row["item_id"])
        uses += [(numbers.setdefault(term, len(numbers)), len(items) - 1) for term in terms(row["text"])]
    if numbers:
        yield items, numbers, uses


def _search_block(docs: DataFrame, items: list[int], numbers: dict[bytes, int], uses: list[tuple[int, int]], top: int) -> DataFrame:
    bags = save(docs.select("doc_id", "text").mapInArrow(_bags(numbers), "doc_id long, n_terms long, bag binary"), "bags")
    n_docs, n_terms = bags.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = bags.mapInArrow(_holders(len(numbers)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weights = np.zeros(len(numbers), dtype=np.int64)
    for row in held.collect():  # one row for each term of the queries
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["n"] + 1)))
    norm = F.expr(f"75L + (25L * n_terms * {n_docs}L) div {max(n_terms, 1)}L")
    bag = Window.partitionBy("bag_hash", "norm", "bag").orderBy(F.col("doc_id").asc_nulls_last())
    members = save(
        bags.where("octet_length(bag) > 0")
        .select("doc_id", norm.alias("norm"), "bag")
        .withColumn("bag_hash", F.xxhash64("norm", "bag"))
        .withColumn("place", F.row_number().over(bag))
        .where(F.col("place") <= top)
        .withColumn("first_id", F.first("doc_id").over(bag)),
        "classes",
    )
    scored = members.where("place = 1").select("bag_hash", "first_id", "norm", "bag")
    scored = scored.mapInArrow(_score(items, uses, weights, top), "item_id long, score long, bag_hash long, first_id long")

    def best(rows: DataFrame, by: Column) -> DataFrame:
        ranking = Window.partitionBy("item_id").orderBy(F.desc("score"), by.asc_nulls_last())
        return rows.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)

    winners = best(scored, F.col("first_id")).drop("rank").withColumnRenamed("first_id", "winner_id")
    placed = winners.join(members.select("doc_id", "bag_hash", "first_id"), "bag_hash").where(F.col("winner_id").eqNullSafe(F.col("first_id")))
    return best(placed, F.col("doc_id")).select("item_id", "rank", "doc_id", "score")


def _bags(numbers: dict[bytes, int]):
    """Each document's number of terms, and its counts of the query terms as sorted pairs of 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                known = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                term, count = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                bags.append(np.stack((term, count.astype(np.int32)), axis=1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                ["doc_id", "n_terms", "bag"],
            )

    return run


def _unpack(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, term and count of every entry of some bags."""
    parts = bags.to_pylist()
    pairs = np.frombuffer(b"".join(parts), dtype=np.int32).reshape(-1, 2)
    return np.repeat(np.arange(len(parts)), [len(part) // 8 for part in parts]), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _holders(n_numbers: int):
    """How many documents of a partition hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_numbers, dtype=np.int64)
        for batch in batches:
            held += np.bincount(_unpack(batch.column("bag"))[1], minlength=n_numbers)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(held[term])], ["term", "n"])

    return run


def _score(items: list[int], uses: list[tuple[int, int]], weights: np.ndarray, top: int):
    """The `top` classes of a partition for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, query = np.array(uses).T
        # A score is below 2^53 as long as a query has no more than DOUBLE_TERMS terms.
        kind = np.float64 if np.bincount(query).max() <= DOUBLE_TERMS else np.int64
        asked = np.zeros((len(weights), len(items)), dtype=kind)
        np.add.at(asked, (term, query), 1)
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
        least = np.zeros(len(items), dtype=np.int64)
        rows = max(1, SCORED_CELLS // max(len(weights), len(items)))
        for part in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
            row, held, count = _unpack(part.column("bag"))
            norm = part.column("norm").to_numpy()
            table = np.zeros((part.num_rows, len(weights)), dtype=kind)
            table[row, held] = weights[held] * (10**9 * count // (1000 * count + 12 * norm[row]))
            scores = (table @ asked).astype(np.int64)
            row, item = np.nonzero((scores > 0) & (scores >= least))
            first = part.column("first_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
            new = item, scores[row, item], part.column("bag_hash").to_numpy()[row], first[row]
            item, score, name, first = (np.concatenate(both) for both in zip(best, new, strict=True))
            order = np.lexsort((first, -score, item))
            start = np.searchsorted(item[order], np.arange(len(items)))
            place = np.arange(len(order)) - start[item[order]]
            least[item[order[place == top - 1]]] = score[order[place == top - 1]]
            best = tuple(column[order[place < top]] for column in (item, score, name, first))
        item, score, name, first = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(items, dtype=np.int64)[item]), pa.array(score), pa.array(name), pa.array(first, mask=first == np.iinfo(np.int64).max)],
            ["item_id", "score", "bag_hash", "first_id"],
        )

    return run
