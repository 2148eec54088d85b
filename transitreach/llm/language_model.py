"""A bigram language model whose counts are kept in a filter that grows with the corpus.

A log-frequency Bloom filter stores a count as its logarithm q: the n-gram is entered together with each of
1..q, and found again by probing 1, 2, … until one is missing. N-grams are dealt into buckets by hash. Each bucket
has as many segments as its n-grams need, and answers there what the texts ask of it, so no task holds the whole filter.

Texts are handled in blocks that number their words, so that the corpus is read once and words are counted
once per block instead of once per use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitreach.llm.tables import save
from transitreach.llm.words import mix, text_slices, word_hashes

#: Size of the filter when every bucket has one segment; fuller buckets get more segments of the same size.
FILTER_BYTES = 32 << 20
#: Bits per entry. With PROBES bits set for each, about 1 in 60 unseen n-grams looks seen once.
ENTRY_BITS = 9
PROBES = 4
#: Base of the logarithm that counts are rounded to.
LOG_BASE = 1.5
#: Weight of the word pair against the single word in a probability.
PAIR_WEIGHT = 0.2
BLOCK_BYTES = 4 << 20
#: Parts that counting and the filter are split into, at most.
MOST_BUCKETS = 2048
#: Stands for the end of a text, and as context for its start.
END = np.uint64(1)


def level(count: np.ndarray) -> np.ndarray:
    """The rounded logarithm of counts, 1 for a count of 1 and 0 for none."""
    return np.where(count > 0, 1 + np.floor(np.log(np.maximum(count, 1)) / np.log(LOG_BASE) + 1e-9), 0).astype(np.int64)


#: The count that each level stands for, the mean of those rounded to it.
LEVEL_COUNTS = np.concatenate(([0.0, 1.0], LOG_BASE ** (np.arange(2, 120) - 0.5)))


class CountFilter:
    """Segments of a log-frequency Bloom filter, one row of bytes each."""

    def __init__(self, segments: np.ndarray) -> None:
        self.segments = segments

    def _places(self, grams: np.ndarray, at_level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        one, step = mix(grams + np.uint64(at_level)), mix(grams ^ np.uint64(0x5851F42D4C957F2D * at_level % 2**64))
        for k in range(PROBES):
            bit = (one + np.uint64(k) * step) % np.uint64(8 * self.segments.shape[1])
            yield (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """The segment of each n-gram, by a hash that doesn't depend on the bucket."""
        return (mix(grams) % np.uint64(len(self.segments))).astype(np.int64)

    def add(self, row: int | np.ndarray, grams: np.ndarray, levels: np.ndarray) -> None:
        start = np.broadcast_to(np.asarray(row) * self.segments.shape[1], grams.shape)
        for at_level in range(1, int(levels.max(initial=0)) + 1):
            high = levels >= at_level
            for byte, bit in self._places(grams[high], at_level):
                np.bitwise_or.at(self.segments.reshape(-1), start[high] + byte, bit)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Levels of n-grams, 0 for those not in the filter."""
        found = np.zeros(len(grams), dtype=np.uint8)
        row = self.rows(grams)
        left, at_level = np.arange(len(grams)), 0
        while len(left):
            at_level += 1
            there = np.ones(len(left), dtype=bool)
            for byte, bit in self._places(grams[left], at_level):
                there &= (self.segments[row[left], byte] & bit) > 0
            left = left[there]
            found[left] = at_level
        return found

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts of n-grams, 0 for those not in the filter."""
        return LEVEL_COUNTS[self.levels(grams)]


def pair_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The hash of every token with the one before it; the first of a text follows END."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[first] = END
    return mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + words)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block by frequency, an end token after every text."""
    for batch in batches:
        for rows, content, offsets in text_slices(batch, BLOCK_BYTES):
            words, first = word_hashes(content, offsets)
            tokens = np.insert(words, first[1:], END)
            vocabulary, codes, uses = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            codes = rank[codes].astype(np.uint32)
            ids = rows.column("doc_id").cast(pa.int64())
            name = np.bitwise_xor.reduce(mix(ids.fill_null(0).to_numpy().view(np.uint64))) ^ np.add.reduce(mix(tokens + np.arange(len(tokens), dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(name.view(np.int64))]),
                    pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                    pa.array([rows.column("held_out").to_pylist()], pa.list_(pa.bool_())),
                    pa.array([(np.diff(first) + 1).tolist()], pa.list_(pa.int64())),
                    pa.array([vocabulary[order].tobytes()], pa.binary()),
                    pa.array([pa.compress(codes.tobytes(), codec="zstd", asbytes=True)], pa.binary()),
                ],
                ["block", "doc_ids", "held_out", "sizes", "vocabulary", "codes"],
            )


class Block:
    """The numbered words of a block of texts."""

    def __init__(self, row: dict) -> None:
        self.name, self.doc_ids = row["block"], row["doc_ids"]
        self.sizes, self.held_out = np.array(row["sizes"], dtype=np.int64), np.array(row["held_out"], dtype=bool)
        self.vocabulary = np.frombuffer(row["vocabulary"], dtype=np.uint64)
        size = int(self.sizes.sum())
        self.codes = np.frombuffer(pa.decompress(row["codes"], 4 * size, codec="zstd", asbytes=True), dtype=np.uint32)
        self.first = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))


_BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, vocabulary binary, codes binary"
_COUNTS = "bucket int, block long, words binary, uses binary, pairs binary, pair_uses binary"
_MERGED = "bucket int, block long, uses binary, word_levels binary, pair_levels binary, tokens long, types long"


def _count(buckets: int):
    """Count the uses of a block's words and pairs in its training texts, dealt out by hash; those of other texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                trained = np.repeat(~block.held_out, block.sizes)
                uses = np.bincount(block.codes[trained], minlength=len(block.vocabulary)).astype(np.uint32)
                pairs, at = np.unique(pair_hashes(block.vocabulary[block.codes], block.first), return_inverse=True)
                pair_uses = np.bincount(at[trained], minlength=len(pairs))
                columns = []
                for grams, counts in ((block.vocabulary, uses), (pairs, pair_uses.astype(np.uint32))):
                    bucket = (grams % np.uint64(buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
                    columns += [[p.tobytes() for p in np.split(x[order], cuts)] for x in (grams, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), pa.array([block.name] * buckets), *(pa.array(c, pa.binary()) for c in columns)],
                    ["bucket", "block", "words", "uses", "pairs", "pair_uses"],
                )

    return run


def _joined(parts: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype=kind)


def _merge(buckets: int):
    """Add up one bucket's counts, enter them in its filter, and answer every block's words and pairs."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        words, at = np.unique(_joined(rows.column("words"), np.uint64), return_inverse=True)
        total = np.bincount(at, _joined(rows.column("uses"), np.uint32), len(words)).astype(np.int64)
        pairs, pair_at = np.unique(_joined(rows.column("pairs"), np.uint64), return_inverse=True)
        pair_total = np.bincount(pair_at, _joined(rows.column("pair_uses"), np.uint32), len(pairs)).astype(np.int64)
        entries = int(level(total).sum() + level(pair_total).sum())
        width = FILTER_BYTES // buckets
        store = CountFilter(np.zeros((max(1, -(-entries * ENTRY_BITS // (8 * width))), width), dtype=np.uint8))
        for grams, counts in ((words, total), (pairs, pair_total)):
            store.add(store.rows(grams), grams, level(counts))

        def dealt(answers: np.ndarray, asked: str) -> list[bytes | None]:
            ends = np.cumsum([len(x) // 8 for x in rows.column(asked).to_pylist()])
            return [*(x.tobytes() for x in np.split(answers, ends[:-1])), None]

        size = rows.num_rows
        return pa.table(
            {
                "bucket": pa.array([bucket] * (size + 1), pa.int32()),
                "block": pa.concat_arrays([*rows.column("block").chunks, pa.nulls(1, pa.int64())]),
                "uses": pa.array(dealt(total[at].astype(np.uint64), "words"), pa.binary()),
                "word_levels": pa.array(dealt(store.levels(words)[at], "words"), pa.binary()),
                "pair_levels": pa.array(dealt(store.levels(pairs)[pair_at], "pairs"), pa.binary()),
                "tokens": pa.array([None] * size + [int(total.sum())], pa.int64()),
                "types": pa.array([None] * size + [int((total > 0).sum())], pa.int64()),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not `held_out`, and score all of them.

    Returns for every input row `(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`. Tokens are the words,
    with A-Z lower-cased, and one end per text. `base_score` is the log10 probability under add-one smoothed exact word counts;
    `score` that under the filter's counts, where a word has PAIR_WEIGHT of its probability from the word before it. A null or empty text is its end alone.
    If nothing is left to learn from, every token is unknown.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = min(MOST_BUCKETS, size // BLOCK_BYTES + 1)
    chosen = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = save(chosen.mapInArrow(_tokenise, _BLOCKS), "token-blocks")
    merged = save(blocks.mapInArrow(_count(buckets), _COUNTS).groupBy("bucket").applyInArrow(_merge(buckets), _MERGED), "counts")
    tokens, types = (n or 0 for n in merged.agg(F.sum("tokens"), F.sum("types")).first())

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = {row["bucket"]: row for row in answers.to_pylist()}

        def answered(grams: np.ndarray, name: str, kind: type) -> np.ndarray:
            out = np.zeros(len(grams), dtype=kind)
            bucket = (grams % np.uint64(buckets)).astype(np.int64)
            out[np.argsort(bucket, kind="stable")] = np.frombuffer(b"".join(found[k][name] for k in range(buckets)), dtype=kind)
            return out

        out = []
        for row in rows.to_pylist():
            block = Block(row)
            exact = answered(block.vocabulary, "uses", np.uint64).astype(np.int64)
            base = np.log10((exact + 1) / (tokens + types + 1))
            seen = LEVEL_COUNTS[answered(block.vocabulary, "word_levels", np.uint8)]
            single = (seen + 1) / (tokens + types + 1)
            pairs, at = np.unique(pair_hashes(block.vocabulary[block.codes], block.first), return_inverse=True)
            together = LEVEL_COUNTS[answered(pairs, "pair_levels", np.uint8)][at]
            before = np.roll(block.codes, 1)
            before[block.first] = np.flatnonzero(block.vocabulary == END)[0]
            context = np.maximum(seen[before], together)
            follows = np.divide(together, context, out=np.zeros(len(at)), where=context > 0)
            known = context > 0
            chance = np.where(known, (1 - PAIR_WEIGHT) * single[block.codes] + PAIR_WEIGHT * follows, single[block.codes])
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(block.doc_ids, pa.int64()),
                        "held_out": pa.array(block.held_out),
                        "n_tokens": pa.array(block.sizes),
                        "n_known": pa.array(np.add.reduceat((exact > 0)[block.codes].astype(np.int64), block.first)),
                        "train_tokens": pa.array(np.full(len(block.sizes), tokens)),
                        "base_score": pa.array(np.add.reduceat(base[block.codes], block.first)),
                        "score": pa.array(np.add.reduceat(np.log10(chance), block.first)),
                    }
                )
            )
        return pa.concat_tables(out)

    return (
        blocks.groupBy("block")
        .cogroup(merged.where("block is not null").select("block", "bucket", "uses", "word_levels", "pair_levels").groupBy("block"))
        .applyInArrow(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
