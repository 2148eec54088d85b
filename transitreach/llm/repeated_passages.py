"""Removal of passages that occur more than once in a corpus, by a distributed suffix sort.

Every window of WINDOW bytes has an anchor, its k-gram of the smallest hash; equal windows have equal anchors at
equal distances. So only windows whose anchor k-gram occurs again need comparing, and only with each other. Where all anchors of
a k-gram stand in the same surroundings, all their windows repeat. Otherwise the windows are
sorted as suffixes: prefix polynomial hashes and binary search give the common extension of two suffixes,
which makes a comparison in the mergesort take logarithmic time. Equal neighbours are then verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.tables import save
from transitreach.llm.words import mix, powers, text_slices

#: Length of the repeated strings that are removed.
WINDOW = 200
#: Length of the k-grams that anchor windows.
ANCHOR = 24
#: Size of the bitmap of k-grams that occur again, which every worker holds. A full one costs time, not results.
BITMAP_BYTES = 16 << 20
BITMAP_PARTS = 64
#: k-grams more frequent than this have their windows dealt out by distance from the anchor.
HOT = 500
HOT_DISTANCES = 4
#: Windows sorted at a time, as far as whole k-grams allow.
SORTED_WINDOWS = 400_000

_BYTE = np.arange(1, 257, dtype=np.uint64)


def prefix_hashes(content: np.ndarray) -> np.ndarray:
    """Sums of the bytes so far times powers of the hash base, modulo 2**64."""
    total = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[content] * powers(len(content) + 1)[0][: len(content)], out=total[1:])
    return total


def hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal spans have equal hashes wherever they stand."""
    return (prefix[end] - prefix[begin]) * powers(len(prefix))[1][begin]


def anchors(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """`(row, first, last, at, gram, around)` for every anchor: the windows from `first` to `last` that it stands
    for, its own place `at`, the hash of its k-gram, and the hash of all bytes that its windows cover."""
    width = WINDOW - ANCHOR + 1
    size = len(content) - ANCHOR + 1
    if size < width:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hashes(content)
    begin = np.arange(size)
    grams = mix(hashes(prefix, begin, begin + ANCHOR))
    keys = np.full(-(-size // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:size] = (grams & ~np.uint64(2**30 - 1)) | begin.astype(np.uint64)
    tiles = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles, axis=1).reshape(-1)
    back = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(back[: size - width + 1], ahead[width - 1 : size])
    at = (least & np.uint64(2**30 - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    whole = np.arange(len(at)) + WINDOW <= offsets[row + 1]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    new = np.append(True, (at[starts][1:] != at[starts][:-1]) | (row[starts][1:] != row[starts][:-1]))
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    around = mix(hashes(prefix, first, last + WINDOW) + (at[first] - first).astype(np.uint64))
    return row[first], first, last, at[first], grams[at[first]], around


def _common(prefix: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Length of the common extension of suffixes, at most WINDOW, by binary search over prefix hashes."""
    low, high = np.zeros(len(one), dtype=np.int64), np.full(len(one), WINDOW)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes(prefix, one, one + middle) == hashes(prefix, two, two + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(content: np.ndarray, prefix: np.ndarray, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Mergesort the first WINDOW bytes of suffixes within each group; `group` ascends. Returns the sorted suffixes.

    All runs of a level merge at once: every suffix finds its place in the neighbouring run by binary search.
    """
    size = np.bincount(group)
    start = np.concatenate(([0], np.cumsum(size)[:-1]))[group]
    end = start + size[group]
    suffixes, run = suffixes.copy(), 1
    most = int(size.max(initial=0))
    while run < most:
        active = np.flatnonzero(end - start > run)
        s, begin = suffixes[active], start[active]
        index = active - begin
        mine = index // run
        left = mine % 2 == 0
        other = begin + np.where(left, mine + 1, mine - 1) * run
        low, high = np.minimum(other, end[active]), np.minimum(other + run, end[active])
        first = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            x, y = s[open_], suffixes[middle]
            common = _common(prefix, x, y)
            equal = common == WINDOW
            near = np.minimum(common, WINDOW - 1)
            after = np.where(equal, ~left[open_], content[y + near] < content[x + near])
            low[open_], high[open_] = np.where(after, middle + 1, low[open_]), np.where(after, high[open_], middle)
        place = begin + (mine // 2) * 2 * run + index % run + (low - first)
        suffixes[place] = s
        run *= 2
    return suffixes


def _repeated(content: np.ndarray, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the suffixes, in ascending order of group, share their first WINDOW bytes with another of the group."""
    prefix = prefix_hashes(content)
    ordered = sort_suffixes(content, prefix, suffixes, group)
    one, two = ordered[:-1], ordered[1:]
    pair = np.flatnonzero((group[1:] == group[:-1]) & (hashes(prefix, one, one + WINDOW) == hashes(prefix, two, two + WINDOW)))
    words = np.ndarray(len(content) - 7, dtype="<u8", buffer=content, strides=(1,))
    for step in range(0, WINDOW, 8):
        pair = pair[words[one[pair] + step] == words[two[pair] + step]]
    again = np.zeros(len(content), dtype=bool)
    again[one[pair]] = again[two[pair]] = True
    return again[suffixes]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that is covered by a string of WINDOW bytes that also starts anywhere else in the corpus.

    Returns `(doc_id, n_bytes, n_removed, n_spans, kept_text)` for every input row; `kept_text` has the remaining
    UTF-8 bytes joined, `n_spans` counts the maximal removed runs. Strings are judged on the input, overlaps count, and no string crosses documents.
    A null text counts as empty; texts under WINDOW bytes stay whole. Only `doc_id` and `text` are read, and repeated rows are documents of their own.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    grams = (
        texts.mapInArrow(_count_grams, "gram long, n long, least long, most long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
        .where("n > 1")
        .select("gram", "n", (F.col("least") != F.col("most")).alias("mixed"))
    )
    again = save(grams, "repeated-grams")
    parts = (
        again.withColumn("part", F.pmod("gram", F.lit(BITMAP_PARTS)))
        .groupBy("part")
        .applyInArrow(_fill_bitmap, "part long, found binary, mixed binary")
        .collect()
    )
    bitmaps = np.zeros((2, BITMAP_PARTS, BITMAP_BYTES // BITMAP_PARTS // 2), dtype=np.uint8)
    for part in parts:
        for k, name in enumerate(("found", "mixed")):
            bitmaps[k, part["part"]] = np.frombuffer(part[name], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)
    places = save(
        texts.mapInArrow(
            _find_places(shared),
            "doc_id long, text_key long, gram long, around long, first int, size int, distance int, context binary",
        ).join(again, "gram"),
        "places",
    )
    surroundings = (
        places.where("mixed")
        .groupBy("gram", "around")
        .agg(*(F.first(c).alias(c) for c in ("n", "size", "distance", "context")), F.count("*").alias("copies"))
    )
    width = F.when(F.col("n") > HOT, HOT_DISTANCES).otherwise(WINDOW)
    nearest = F.col("distance") - F.col("size") + 1
    dealt = (
        surroundings.withColumn("width", width)
        .withColumn("share", F.explode(F.sequence(F.floor(nearest / F.col("width")), F.floor(F.col("distance") / F.col("width")))))
        .withColumn("far", F.least("distance", (F.col("share") + 1) * F.col("width") - 1).cast("int"))
        .withColumn("near", F.greatest(nearest, F.col("share") * F.col("width")).cast("int"))
        .select(
            "gram",
            "share",
            "around",
            "far",
            (F.col("distance") - F.col("far")).alias("skip"),
            (F.col("copies") > 1).alias("copied"),
            F.substring("context", F.col("distance") - F.col("far") + 1, F.col("far") - F.col("near") + WINDOW).alias("context"),
        )
        .repartition("gram", "share")
        .sortWithinPartitions("gram", "share")
        .mapInArrow(_compare, "gram long, around long, start int, stop int")
    )
    found = places.where("not mixed").select("doc_id", "text_key", "first", (F.col("first") + F.col("size")).alias("last")).union(
        places.where("mixed")
        .drop("context")
        .join(dealt, ["gram", "around"])
        .select("doc_id", "text_key", F.col("first") + F.col("start"), F.col("first") + F.col("stop"))
    )
    spans = found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    keys = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["text_key"] == spans["text_key"])
    return texts.join(spans, keys, "left").select(texts["doc_id"], "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"
    )


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and k-gram, how many anchors there are, and the range of the hashes of their surroundings."""
    for batch in batches:
        for _, content, offsets in text_slices(batch):
            *_, gram, around = anchors(content, offsets)
            order = np.lexsort((around.view(np.int64), gram))
            gram, around = gram[order], around[order]
            start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(gram)])
            end = np.append(start[1:], len(gram))[: len(start)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (gram[start].view(np.int64), end - start, around[start].view(np.int64), around[end - 1].view(np.int64))],
                ["gram", "n", "least", "most"],
            )


def _bit(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, byte and mask of k-grams in a bitmap."""
    bit = mix(gram.view(np.uint64)) % np.uint64(8 * (BITMAP_BYTES // BITMAP_PARTS // 2))
    return gram.view(np.int64) % BITMAP_PARTS, (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)


def _fill_bitmap(key: tuple, rows: pa.Table) -> pa.Table:
    _, byte, mask = _bit(rows.column("gram").to_numpy())
    maps = np.zeros((2, BITMAP_BYTES // BITMAP_PARTS // 2), dtype=np.uint8)
    mixed = rows.column("mixed").to_numpy()
    np.bitwise_or.at(maps[0], byte, mask)
    np.bitwise_or.at(maps[1], byte[mixed], mask[mixed])
    return pa.table({"part": [key[0].as_py()], "found": [maps[0].tobytes()], "mixed": [maps[1].tobytes()]})


def _find_places(shared):
    """The anchors whose k-gram may occur again, with the bytes around those that may need sorting."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = shared.value
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                row, first, last, at, gram, around = anchors(content, offsets)
                part, byte, mask = _bit(gram)
                hit = (maps[0, part, byte] & mask) > 0
                row, first, last, at, gram, around, part, byte, mask = (x[hit] for x in (row, first, last, at, gram, around, part, byte, mask))
                mixed = (maps[1, part, byte] & mask) > 0
                take = pa.array(row)
                context = [content[a : b + WINDOW].tobytes() if m else None for a, b, m in zip(first, last, mixed, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()).take(take),
                        rows.column("text_key").take(take),
                        pa.array(gram.view(np.int64)),
                        pa.array(around.view(np.int64)),
                        pa.array((first - offsets[row]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array((at - first).astype(np.int32)),
                        pa.array(context, pa.binary()),
                    ],
                    ["doc_id", "text_key", "gram", "around", "first", "size", "distance", "context"],
                )

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of whole (gram, share) keys, and give the runs of repeated ones per surroundings."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            gram, share = (part.column(c).to_numpy() for c in ("gram", "share"))
            cut = int(np.flatnonzero((gram == gram[-1]) & (share == share[-1]))[0])
            before = held[-1].slice(held[-1].num_rows - 1).to_pylist()[0] if held else None
            if held and (cut or (before["gram"], before["share"]) != (gram[0], share[0])):
                whole = 0 if not cut else cut
                yield _runs(pa.Table.from_batches([*held, part.slice(0, whole)]))
                held = []
            elif cut:
                yield _runs(pa.Table.from_batches([part.slice(0, cut)]))
            held.append(part.slice(cut))
    if held:
        yield _runs(pa.Table.from_batches(held))


def _runs(rows: pa.Table) -> pa.RecordBatch:
    contexts = rows.column("context").to_pylist()
    content = np.frombuffer(b"".join(contexts) + bytes(8), dtype=np.uint8)
    length = np.array([len(c) for c in contexts])
    count = length - WINDOW + 1
    source = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    suffix = (np.cumsum(length) - length)[source] + step
    distance = rows.column("far").to_numpy()[source] - step
    gram = np.unique(rows.column("gram").to_numpy(), return_inverse=True)[1][source]
    order = np.lexsort((distance, gram))
    group = np.cumsum(np.append(False, (gram[order][1:] != gram[order][:-1]) | (distance[order][1:] != distance[order][:-1])))
    again = np.zeros(len(source), dtype=bool)
    again[order] = _repeated(content, suffix[order], group)
    again |= rows.column("copied").to_numpy()[source]
    edge = np.append(True, source[1:] != source[:-1])
    starts = np.flatnonzero(again & (edge | ~np.append(False, again[:-1])))
    stops = np.flatnonzero(again & (np.append(edge[1:], True) | ~np.append(again[1:], False)))
    skip = rows.column("skip").to_numpy()[source[starts]]
    take = pa.array(source[starts])
    return pa.RecordBatch.from_arrays(
        [
            rows.column("gram").combine_chunks().take(take),
            rows.column("around").combine_chunks().take(take),
            pa.array((skip + step[starts]).astype(np.int32)),
            pa.array((skip + step[stops] + 1).astype(np.int32)),
        ],
        ["gram", "around", "start", "stop"],
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the windows that start from `first` up to `last` out of each text."""
    for batch in batches:
        for rows, content, offsets in text_slices(batch):
            text, out = content.tobytes(), []
            spans = rows.column("spans").to_pylist()
            for begin, end, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans, strict=True):
                kept, at, removed, runs = [], 0, 0, 0
                reached = -1
                for first, stop in sorted((s["first"], s["last"] - 1 + WINDOW) for s in found or []):
                    if first > reached:
                        kept.append(text[begin + at : begin + first])
                        runs += 1
                    removed += max(0, stop - max(first, reached))
                    at = reached = max(reached, stop)
                kept.append(text[begin + at : end])
                out.append((end - begin, removed, runs, b"".join(kept)))
            sizes, removed, runs, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"],
            )
