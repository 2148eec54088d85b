"""Periodic runs: stretches of text in which a few words repeat over and over.

A run with period q makes every word equal to the one q words on. For each period, documents are probed at grid points
three periods apart, which is about n log n probes in all and misses no run of four periods or more. How far a probe's two
positions agree to both sides gives the whole run.

Those lengths come from a sorted sample of the suffixes. The sample positions form a difference cover: any two positions
reach two sample positions at the same distance within COVER_SPAN words. Only these few words are compared one by one; the
rest is the least common prefix between two neighbours in sorted order, from a table of range minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Residues that contain every difference modulo COVER_SPAN.
COVER = (1, 5, 11, 24, 25, 27)
COVER_SPAN = 31
#: A run has at least so many periods, and so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Words that a probe compares before its document takes part in sorting.
SIEVE_WORDS = 8
PROBES = 1 << 20
SLICE_BYTES = 1 << 20

_IN_COVER = np.isin(np.arange(COVER_SPAN), COVER)
_TURNS = (np.arange(COVER_SPAN)[:, None] + np.arange(COVER_SPAN)) % COVER_SPAN
#: How far two positions are from the next sample positions at the same distance, by their residues.
_TO_SAMPLE = np.argmax(_IN_COVER[_TURNS][:, None] & _IN_COVER[_TURNS][None], axis=2)


def matching(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from a and from b on are equal, up to `most`."""
    found = np.zeros(len(a), dtype=np.int64)
    most = np.broadcast_to(most, len(a))
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[words[a[live] + found[live]] == words[b[live] + found[live]]]
        found[live] += 1
        live = live[found[live] < most[live]]
    return found


class CommonPrefixes:
    """Lengths of common prefixes of suffixes of `words`, whose last word must occur nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        places = np.flatnonzero(_IN_COVER[np.arange(len(words)) % COVER_SPAN])
        self.sample = np.full(len(words) + 1, len(places))
        self.sample[places] = np.arange(len(places))
        padded = np.append(words, np.zeros(COVER_SPAN, words.dtype)).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, COVER_SPAN)[places]
        rank = np.unique(np.ascontiguousarray(blocks).view(f"S{4 * COVER_SPAN}").ravel(), return_inverse=True)[1]
        ranks, further = [np.append(rank, -1)], []
        while len(places) and rank.max() + 1 < len(places):
            step = COVER_SPAN << len(further)
            further.append(np.append(self.sample[np.minimum(places + step, len(words))], len(places)))
            rank = np.unique(rank * (len(places) + 1) + ranks[-1][further[-1][:-1]] + 1, return_inverse=True)[1]
            ranks.append(np.append(rank, -1))
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(further))):
            same = ranks[level][a] == ranks[level][b]
            shared[same] += COVER_SPAN << level
            a, b = np.where(same, further[level][a], a), np.where(same, further[level][b], b)
        self.minima = [shared]
        while 2 << len(self.minima) - 1 <= len(shared):
            half, last = 1 << len(self.minima) - 1, self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common prefix lengths of the suffixes at a and at b, which differ."""
        ahead = _TO_SAMPLE[a % COVER_SPAN, b % COVER_SPAN]
        found = matching(self.words, a, b, ahead)
        on = np.flatnonzero(found == ahead)
        if len(on):
            one, two = (self.rank[self.sample[side[on] + ahead[on]]] for side in (a, b))
            low, high = np.minimum(one, two), np.maximum(one, two)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            for k in np.unique(level):
                at = level == k
                found[on[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
            found[on] += matching(self.words, a[on] + found[on], b[on] + found[on], COVER_SPAN)
        return found


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents in one array, each between two words of its own, and where each begins."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes
    words = np.zeros(sizes.sum() + len(texts) + 1, dtype=np.int64)
    top = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    words[np.append(0, starts + sizes)] = top + np.arange(len(texts) + 1)
    for start, text in zip(starts.tolist(), texts, strict=True):
        words[start : start + len(text)] = text
    return words, starts


def _probes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The document, position and period of every grid point that may lie in a run."""
    periods = sizes // LEAST_PERIODS
    doc = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    stride = (LEAST_PERIODS - 1) * period
    points = -(-(sizes[doc] - period) // stride)
    total = np.cumsum(points)
    first = 0
    while first < len(doc):
        last = max(first + 1, int(np.searchsorted(total, total[first] - points[first] + PROBES)))
        part = slice(first, last)
        row = np.repeat(np.arange(first, last), points[part])
        at = starts[doc[row]] + stride[row] * (np.arange(len(row)) - np.repeat(total[part] - points[part] - total[first] + points[first], points[part]))
        hit = words[at] == words[at + period[row]]
        row, at = row[hit], at[hit]
        # Of the three periods around a grid point in a run, half or more lie to one side.
        needed = np.minimum(stride[row] // 2, SIEVE_WORDS)
        right = matching(words, at + 1, at + 1 + period[row], needed) == needed
        back = len(words) - at
        left = matching(words[::-1], back, back - period[row], needed) == needed
        hit = left | right
        yield doc[row[hit]], at[hit], period[row[hit]]
        first = last


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of documents given as word numbers: document, start, length and period, in this order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    words, starts = _joined(texts)
    doc, at, period = (np.concatenate(part) for part in zip((np.zeros(0, np.int64),) * 3, *_probes(words, starts, sizes), strict=True))
    if not len(doc):
        return doc, at, at, period
    chosen, index = np.unique(doc, return_inverse=True)
    words, new_starts = _joined([texts[k] for k in chosen.tolist()])
    at = at - starts[doc] + new_starts[index]
    after = CommonPrefixes(words).lengths(at, at + period)
    before = CommonPrefixes(words[::-1]).lengths(len(words) - at, len(words) - at - period)
    start, length = at - before - new_starts[index], before + period + after
    run = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    doc, start, length, period = doc[run], start[run], length[run], period[run]
    # A stretch found with several periods has the smallest; the others are its multiples.
    order = np.lexsort((period, length, start, doc))
    stretch = np.stack((doc, start, length))[:, order]
    order = order[np.append(True, (stretch[:, 1:] != stretch[:, :-1]).any(axis=0))[: len(order)]]
    order = order[np.lexsort((period[order], start[order], doc[order]))]
    return doc[order], start[order], length[order], period[order]


_RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text, and collapse each to its first period.

    Returns `(doc_id, n_words, runs, collapsed_text)` for every input row. Words are parted by blanks, tabs and line breaks;
    case matters. `runs` lists `(start, length, period)` in words from 0, by start, then period: every longest stretch that
    repeats its first `period` words at least LEAST_PERIODS times in all and has LEAST_WORDS words or more. Its smallest period
    counts. `collapsed_text` joins the words that no run repeats by single blanks. A null or blank text has no words
    or runs and an empty collapsed text. Repeated rows each give a row. Only `doc_id` and `text` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            first = size = 0
            for k, text in enumerate(texts):
                size += len(text.as_buffer() or b"") if text.is_valid else 0
                if size >= SLICE_BYTES or k + 1 == len(texts):
                    yield collapse(batch.column("doc_id").slice(first, k + 1 - first), texts.slice(first, k + 1 - first).to_pylist())
                    first, size = k + 1, 0

    def collapse(doc_ids: pa.Array, texts: list[bytes | None]) -> pa.RecordBatch:
        split = [(text or b"").split() for text in texts]
        numbers: dict[bytes, int] = {}
        coded = [np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64) for words in split]
        doc, start, length, period = find_runs(coded)
        ends = np.searchsorted(doc, np.arange(len(split) + 1))
        collapsed = []
        for words, low, high in zip(split, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            if low < high:
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, start[low:high] + period[low:high], 1)
                np.add.at(depth, start[low:high] + length[low:high], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            collapsed.append(b" ".join(words))
        runs = pa.StructArray.from_arrays([pa.array(part) for part in (start, length, period)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.cast(pa.int64()),
                pa.array([len(words) for words in split], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "runs", "collapsed_text"],
        )

    return docs.select("doc_id", "text").mapInArrow(run, _RUNS)
