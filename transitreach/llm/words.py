"""Vectorised work on the bytes of document texts inside Arrow batches.

Words are the maximal runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, compared with A-Z lower-cased. Each word is
named by a 64-bit polynomial hash, so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        out = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers, _inverses = out
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about `size` bytes of text.

    Yields the rows, the UTF-8 bytes of their texts joined, and the row offsets
    in them. A null text counts as empty; a longer text comes alone and whole.
    """
    texts = pc.fill_null(batch.column("text"), "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first), content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in order, and the index of the first word of each row (one more at the end)."""
    inside = ~_BLANK[content]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(content))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def hash_sums(content: np.ndarray) -> np.ndarray:
    """Prefix sums of the lower-cased bytes times powers of the hash base."""
    total = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[content] * powers(len(content) + 1)[0][: len(content)], out=total[1:])
    return total


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes that depends on its lower-cased content alone."""
    return mix((sums[end] - sums[begin]) * powers(len(sums))[1][begin])


def word_hashes(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of the first word of each row (one more at the end)."""
    begin, end, first = word_spans(content, offsets)
    return span_hashes(hash_sums(content), begin, end), first


def shingle_sets(content: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of distinct runs of `width` words, as sorted 64-bit hashes, and the offsets of the rows in them.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    words, first = word_hashes(content, offsets)
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs *= np.uint64(0xC2B2AE3D27D4EB4F)
        runs += words[k : k + len(runs)]
    runs = mix(runs)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= width:
            found = np.sort(runs[start : end - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            whole = np.uint64(end - start)
            for word in words[start:end]:
                whole = mix(np.array([whole * np.uint64(3)]) + word)[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(runs[:0])
    ends = np.cumsum([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else runs[:0]), ends
