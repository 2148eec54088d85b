"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over words and word beginnings that labelled toxic texts favour. An inverted index
of the examples holds, per term, blocks of postings and the largest weight of each block. A search opens blocks in order of the
best cosine they could give and stops once no block can beat the neighbours found, so it is exact.
The neighbours vote, the closer the stronger, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.quality_rules import labelled_sample
from transitreach.llm.tables import save
from transitreach.llm.words import hash_sums, span_hashes, text_slices, word_spans

#: Labelled documents in the index, at most about so many.
EXAMPLES = 10_000
#: Terms of the vocabulary, at most.
TERMS = 2_000
#: Bytes of a word's beginning that count as a term of their own.
PREFIXES = (5, 6, 8)
NEIGHBOURS = 15
BLOCK = 256
#: Weight of the term that every text shares, per square root of 100 words. It keeps one chance hit in a long text from looking like a toxic one.
BACKGROUND = 2.0


def terms(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the row of each, and the number of words per row."""
    begin, end, first = word_spans(content, offsets)
    sums = hash_sums(content)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes, rows = [span_hashes(sums, begin, end)], [row]
    for length in PREFIXES:
        long = end - begin > length
        hashes.append(span_hashes(sums, begin[long], begin[long] + length) ^ np.uint64(length))
        rows.append(row[long])
    return np.concatenate(hashes), np.concatenate(rows), np.diff(first)


class ExampleIndex:
    """Labelled TF-IDF vectors of unit length in a block-max inverted index. Equal vectors share an entry."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, rows: list[tuple[int, int, np.ndarray, np.ndarray, int]]) -> None:
        """`rows` has `(doc_id, toxic, term numbers, counts, words)`; the vocabulary is sorted."""
        self.vocabulary, self.idf = vocabulary, idf
        self.plain: tuple[float, list[dict]] | None = None
        entries: dict[tuple[bytes, bytes], list[int]] = {}
        for doc_id, toxic, term, count, words in rows:
            term, weight = self.vector(term, count, words)
            entry = entries.setdefault((term.tobytes(), np.round(weight, 3).astype(np.float32).tobytes()), [0, 0, doc_id])
            entry[0] += toxic
            entry[1] += 1
            entry[2] = min(entry[2], doc_id)
        ordered = sorted(entries.items())
        self.toxic, self.size, self.doc_id = np.array([e for _, e in ordered], dtype=np.int64).reshape(-1, 3).T
        vectors = [(np.frombuffer(t, dtype=np.int64), np.frombuffer(w, dtype=np.float32)) for (t, w), _ in ordered]
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term, weight = (np.concatenate([v[k] for v in vectors]) if vectors else np.zeros(0, t) for k, t in enumerate((np.int64, np.float32)))
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order].astype(np.float64)
        self.blocks = -(-len(vectors) // BLOCK)
        cell = term[order] * self.blocks + self.example // BLOCK
        cells = np.arange((len(vocabulary) + 1) * self.blocks + 1)
        self.start = np.searchsorted(cell, cells).reshape(-1)
        self.most = np.zeros(len(cells) - 1)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(-1, max(self.blocks, 1))

    def vector(self, term: np.ndarray, count: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The terms and weights of a text, with the shared background term last, at unit length."""
        weight = np.append(np.sqrt(count) * self.idf[term], BACKGROUND * np.sqrt((words + 1) / 100))
        return np.append(term, len(self.vocabulary)).astype(np.int64), weight / np.sqrt((weight**2).sum())

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The NEIGHBOURS entries of the highest cosine, and their cosines, best first."""
        found, cosine = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not self.blocks:
            return found, cosine
        bound = weight @ self.most[term]
        for block in np.argsort(-bound, kind="stable"):
            if len(found) == NEIGHBOURS and bound[block] <= cosine[-1]:
                break
            score = np.zeros(BLOCK)
            for t, w in zip(term, weight, strict=True):
                at = t * self.blocks + block
                postings = slice(self.start[at], self.start[at + 1])
                score[self.example[postings] - block * BLOCK] += w * self.weight[postings]
            hit = np.flatnonzero(score)
            found, cosine = np.append(found, hit + block * BLOCK), np.append(cosine, score[hit])
            best = np.lexsort((found, -cosine))[:NEIGHBOURS]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def score(self, term: np.ndarray, count: np.ndarray, words: int) -> tuple[float, list[dict]]:
        """The share of toxic votes, and the three nearest examples."""
        if not len(term) and self.plain:  # at unit length, all texts without a term are equal
            return self.plain
        example, cosine = self.nearest(*self.vector(term, count, words))
        vote = self.size[example] / (1.01 - np.minimum(cosine, 1)) ** 2
        toxic = float((vote * self.toxic[example] / self.size[example]).sum() / vote.sum()) if len(example) else 0.0
        near = [
            {"doc_id": int(self.doc_id[k]), "similarity": float(c), "toxic": float(self.toxic[k] / self.size[k])}
            for k, c in zip(example[:3], cosine[:3], strict=True)
        ]
        found = min(max(toxic, 0.0), 1.0), near
        if not len(term):
            self.plain = found
        return found


EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.float64())]))


def _choose_terms(sample: DataFrame) -> DataFrame:
    """`(term, df)` of the terms that toxic texts of the sample favour most, TERMS at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                label = rows.column("toxic").to_numpy().astype(np.int64)
                hashes, row, _ = terms(content, offsets)
                order = np.lexsort((row, hashes))
                hashes, row = hashes[order], row[order]
                first = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(hashes)]
                term, at = np.unique(hashes[first], return_inverse=True)
                toxic = np.bincount(at, label[row[first]], len(term)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(term)))], ["term", "toxic", "df"]
                )

    size = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = size["toxic"] or 0, size["n"] - (size["toxic"] or 0)
    lift = (F.col("toxic") / max(toxic, 1)) / ((F.col("df") - F.col("toxic") + 0.5) / (clean + 1))
    return (
        sample.mapInArrow(count, "term long, toxic long, df long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("df").alias("df"))
        .where((F.col("toxic") >= 3) & (lift > 4))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "term")
        .limit(TERMS)
        .select("term", "df")
    )


def _count_terms(vocabulary: np.ndarray, content: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Per row the vocabulary terms in it, their counts, and the number of words."""
    hashes, row, words = terms(content, offsets)
    if not len(vocabulary):
        return [(np.zeros(0, np.int64), np.zeros(0, np.int64), int(n)) for n in words]
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    known = vocabulary[at] == hashes
    pair, count = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
    cuts = np.searchsorted(pair, np.arange(1, len(words)) * len(vocabulary))
    parts = zip(np.split(pair % len(vocabulary), cuts), np.split(count, cuts), words.tolist(), strict=True)
    return list(parts)


def build_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index a bounded sample of the documents labelled in `labels (doc_id, toxic)`."""
    known = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sample = save(labelled_sample(docs, known, EXAMPLES), "examples")
    chosen = sorted((r["term"] % 2**64, r["df"]) for r in _choose_terms(sample).collect())
    vocabulary = np.array([term for term, _ in chosen], dtype=np.uint64)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                found = _count_terms(vocabulary, content, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        rows.column("toxic"),
                        pa.array([t.astype(np.int64).tobytes() for t, _, _ in found], pa.binary()),
                        pa.array([c.astype(np.int64).tobytes() for _, c, _ in found], pa.binary()),
                        pa.array([n for _, _, n in found], pa.int64()),
                    ],
                    ["doc_id", "toxic", "terms", "counts", "words"],
                )

    rows = sample.mapInArrow(vectors, "doc_id long, toxic int, terms binary, counts binary, words long").collect()
    idf = np.log((len(rows) + 1) / (np.array([df for _, df in chosen], dtype=float) + 1))
    return ExampleIndex(
        vocabulary,
        idf,
        [(r["doc_id"], r["toxic"], np.frombuffer(r["terms"], np.int64), np.frombuffer(r["counts"], np.int64), r["words"]) for r in rows],
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by its nearest examples among those labelled in `labels (doc_id, toxic)`.

    Returns `(doc_id, score, evidence)` for every input row: the weighted share of toxic examples, from 0 to 1, and the three
    nearest with their cosine. Only the text is scored. A null or empty text gets the votes of the shortest clean-looking examples.
    Rows with a null label teach nothing; without labels every score is 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                found = [examples.score(*text) for text in _count_terms(examples.vocabulary, content, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array([score for score, _ in found], pa.float64()),
                        pa.array([near for _, near in found], EVIDENCE),
                    ],
                    ["doc_id", "score", "evidence"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,toxic:double>>"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose toxicity score is below the threshold; no row moves."""
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                found = _count_terms(examples.vocabulary, content, offsets)
                yield rows.filter(pa.array([examples.score(*text)[0] < threshold for text in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
