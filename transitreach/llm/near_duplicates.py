"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. 128 minwise tokens stand for
the set. In each of several independent trees, a node hands every document on to a
few children, chosen by token positions that depend on the node alone, so two
similar documents keep meeting while dissimilar ones part. Nodes small enough are
compared exhaustively, by 4-bit sketches of the tokens; larger ones branch again. The deeper two
documents have to meet, the likelier a tree parts them, so documents of larger nodes go through more trees.
Pairs that look similar are confirmed on the full shingle sets.

A group of thousands of copies would give millions of pairs, so no step lists them. First every node proposes only
the strongest link of each document, a maximum spanning forest, and the confirmed links form classes. Then the nodes
are visited again: documents that look similar to one of another class are brought there with their full sets, and the
node settles itself, naming one link for every two classes it joins. Both steps give fewer links than a node has documents.
A node that stays large however deep it lies is settled in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.components import connected_components
from transitreach.llm.tables import save
from transitreach.llm.words import mix, shingle_sets, text_slices

TOKENS = 128
#: Chance that two documents just similar enough meet in some tree.
RECALL = 0.988
START_DEPTH = 4
MAX_DEPTH = 16
#: Levels after which the number of trees is raised.
DEPTH_STEP = 4
LEAF_ROWS = 4096
SMALL_LEAF = 32
SKETCH_MARGIN = 0.12
#: Documents of a large node that are compared with all its blocks when links are first proposed.
HUB_ROWS = 16
#: Shingles that a task holds of one side when it settles a node.
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_MATCHES = np.array([(x & 15 == 0) + (x >> 4 == 0) for x in range(256)], dtype=np.uint8)


def minwise_tokens(sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128 minwise 32-bit tokens of every non-empty set, one row each."""
    folded = (sets ^ (sets >> np.uint64(32))).astype(np.uint32)
    starts = ends[:-1][np.diff(ends) > 0]
    out = np.empty((len(starts), TOKENS), dtype=np.uint32)
    for k, factor in enumerate(_MULTIPLIERS):
        turned = folded * factor
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x85EBCA6B)
        out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def branch(rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Hand each (row, node) on to the children that the node chooses, about 1 / similarity of them."""
    chosen = mix(nodes[:, None] + np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at, token = np.nonzero(chosen < np.uint64(int(2**64 / (similarity * TOKENS))))
    values = tokens[rows[at], token].astype(np.uint64)
    return rows[at], mix(chosen[at, token] + values * np.uint64(0xC2B2AE3D27D4EB4F))


def trees_for(depth: int) -> int:
    """How many trees it takes for RECALL if documents meet at this depth.

    Two documents at the threshold share one child a node on average, a Poisson number.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - exp(-meet)
    return ceil(log(1 - RECALL) / log(1 - meet))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class every document with those it reaches over links of at least `percent` Jaccard similarity.

    Returns `(doc_id, n_shingles, component_id, kept)`, one row per input row: the size of
    the shingle set, the smallest doc_id of the class, and whether this document is that one.
    Only `doc_id` and `text` are read. A document with fewer than `shingle_words` words has its
    whole word sequence as its one shingle. A null or blank text has none and stands alone. Rows that
    repeat a doc_id count as one document; a row without doc_id stands alone, with a null class.
    """
    similarity = percent / 100
    signed = save(docs.select("doc_id", "text").mapInArrow(_sign(shingle_words), _SIGNED), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    groups = linkable.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("group_id"))
    copies = linkable.join(groups, ["digest_a", "digest_b"]).select(
        F.col("doc_id").alias("a"), F.col("group_id").alias("b")
    )
    unique = save(
        linkable.join(groups, ["digest_a", "digest_b"])
        .where("doc_id = group_id")
        .select("doc_id", "n_shingles", "tokens")
        .dropDuplicates(["doc_id", "n_shingles"]),
        "unique-sets",
    )
    unique = unique.withColumn("class", F.col("doc_id"))
    proposed = save(_visit_nodes(unique, similarity, _propose_links(similarity)).select("a", "b").distinct(), "proposed")
    active = save(proposed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "active")
    sets = save(
        docs.select("doc_id", "text").join(active, "doc_id", "left_semi").mapInArrow(_write_sets(shingle_words), _SETS),
        "sets",
    ).where("octet_length(shingles) > 0")
    links = save(_confirm(proposed.where("a != b"), sets, percent), "confirmed")
    classes = connected_components(links).withColumnRenamed("id", "doc_id")
    labelled = save(
        unique.join(active, "doc_id", "left_semi")
        .join(classes, "doc_id", "left")
        .withColumn("class", F.coalesce("component", "doc_id"))
        .drop("component"),
        "classes",
    )
    apart = _visit_nodes(labelled, similarity, _find_apart(similarity))
    met = apart.select(F.col("a").alias("doc_id"), "node").join(labelled.select("doc_id", "class"), "doc_id").join(sets, "doc_id")
    settled = met.repartition("node").sortWithinPartitions("node").mapInArrow(_settle(percent), "a long, b long")
    links = links.union(save(settled, "settled")).union(copies)
    return (
        signed.select("doc_id", "n_shingles")
        .join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
        )
    )


_SIGNED = "doc_id long, n_shingles long, digest_a long, digest_b long, tokens binary"
_SETS = "doc_id long, shingles binary"
_NODE_ROWS = "node long, doc_id long, class long, n_shingles long, depth int, sketch binary"
_PAIRS = "a long, b long, node long, depth int"
#: What a result of a node means, in place of a depth: it is final, or a row of block `b` of a node too deep to branch.
_FINAL, _BLOCK = -1, -2


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                sets, ends = shingle_sets(content, offsets, width)
                size = np.diff(ends)
                full = size > 0
                digests = np.zeros((2, len(size)), dtype=np.uint64)
                tokens = np.full(len(size), None, dtype=object)
                if full.any():
                    starts = ends[:-1][full]
                    digests[0, full] = mix(np.add.reduceat(sets, starts))
                    digests[1, full] = np.add.reduceat(mix(sets + np.uint64(1)), starts)
                    tokens[full] = [t.tobytes() for t in minwise_tokens(sets, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(size.astype(np.int64)),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.array(tokens, type=pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "tokens"],
                )

    return run


def _write_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                sets, ends = shingle_sets(content, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array([sets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], type=pa.binary()),
                    ],
                    ["doc_id", "shingles"],
                )

    return run


def _visit_nodes(docs: DataFrame, similarity: float, visit: Callable) -> DataFrame:
    """What `visit` makes of the documents that meet in each small node of the trees, as `(a, b, node)`."""
    found, branched = None, None
    first, last = 0, trees_for(START_DEPTH)
    rows = docs.mapInArrow(_paths(similarity, range(first, last)), _NODE_ROWS)
    depth = START_DEPTH
    while True:
        met = save(
            rows.repartition("node").sortWithinPartitions("node", "class", "doc_id").mapInArrow(visit, _PAIRS), "nodes"
        )
        final = met.where(F.col("depth") == _FINAL).select("a", "b", "node")
        found = final if found is None else found.union(final)
        large = met.where(F.col("depth") != _FINAL)
        if not large.isEmpty():
            branching = large.where(F.col("depth") >= 0).select(F.col("a").alias("doc_id"), "node", "depth")
            reached = branching.select("doc_id", F.least(F.col("depth") + 1, F.lit(MAX_DEPTH)).alias("depth"))
            branched = reached if branched is None else branched.union(reached)
            blocks = large.where(F.col("depth") == _BLOCK).select(F.col("a").alias("doc_id"), "node", F.col("b").alias("block"))
            rows = (
                branching.join(docs, "doc_id")
                .unionByName(_block_pairs(blocks.join(docs, "doc_id")))
                .mapInArrow(_paths(similarity, None), _NODE_ROWS)
            )
            continue
        while depth < MAX_DEPTH and branched is not None:
            depth = min(depth + DEPTH_STEP, MAX_DEPTH)
            first, last = last, trees_for(depth)
            deep = docs.join(branched.where(F.col("depth") > depth - DEPTH_STEP), "doc_id", "left_semi")
            if not deep.isEmpty():
                rows = deep.mapInArrow(_paths(similarity, range(first, last)), _NODE_ROWS)
                break
        else:
            return found


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Every two blocks of a node as a node of their own, but for those that hold one class only.

    The blocks are numbered in the order of their classes.
    """
    spans = rows.groupBy("node", "block").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    later = spans.select("node", F.col("block").alias("other"), F.col("high").alias("last"))
    pairs = spans.join(later, "node").where("block < other and low != last")
    members = pairs.select("node", F.xxhash64("node", "block", "other").alias("pair"), F.explode(F.array("block", "other")).alias("block"))
    return (
        rows.join(members, ["node", "block"])
        .drop("node", "block")
        .withColumnRenamed("pair", "node")
        .withColumn("depth", F.lit(MAX_DEPTH + 1))
    )


def _paths(similarity: float, trees: range | None):
    """Follow documents from the roots of the given trees to the start depth, or one level on from a given node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)
                low = (tokens & np.uint32(15)).astype(np.uint8)
                sketches = low[:, ::2] | (low[:, 1::2] << 4)
                if trees:
                    rows = np.repeat(np.arange(len(tokens)), len(trees))
                    nodes = np.tile(mix(np.array(trees, dtype=np.uint64) + np.uint64(1)), len(tokens))
                    for _ in range(START_DEPTH):
                        rows, nodes = branch(rows, nodes, tokens, similarity)
                    depth = np.full(len(rows), START_DEPTH, dtype=np.int32)
                else:
                    before = batch.column("node").to_numpy().view(np.uint64)
                    settled = batch.column("depth").to_numpy() > MAX_DEPTH
                    rows, nodes = branch(np.flatnonzero(~settled), before[~settled], tokens, similarity)
                    rows, nodes = np.append(np.flatnonzero(settled), rows), np.append(before[settled], nodes)
                    depth = (batch.column("depth").to_numpy()[rows] + 1).astype(np.int32)
                take = pa.array(rows)
                kept = sketches[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes.view(np.int64)),
                        batch.column("doc_id").take(take),
                        batch.column("class").take(take),
                        batch.column("n_shingles").take(take),
                        pa.array(depth),
                        pa.array([s.tobytes() for s in kept], type=pa.binary()),
                    ],
                    ["node", "doc_id", "class", "n_shingles", "depth", "sketch"],
                )

    return run


def _similar(sketch: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Estimated similarities of rows to rows, 0 where the estimate or the set sizes rule a link out."""
    equal = _MATCHES[sketch ^ others].sum(-1, dtype=np.int32) / TOKENS
    estimate = (equal - 1 / 16) / (15 / 16)
    fits = np.minimum(sizes, other_sizes) >= similarity * np.maximum(sizes, other_sizes)
    return np.where(fits & (estimate >= similarity - SKETCH_MARGIN), estimate, 0)


def _node_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, int | None]]:
    """Several whole nodes at a time, with None, or one block of a node of over `most` rows, with its number.

    Rows have to come sorted by node. No more than one batch and about `most` rows are held.
    """
    held: list[pa.RecordBatch] = []
    block, size = 0, most // 2
    for batch in (whole.slice(at, size) for whole in batches for at in range(0, whole.num_rows, size)):
        node = batch.column("node").to_numpy()
        more = int(np.searchsorted(node, node[0], side="right")) if held and held[-1].column("node")[-1].as_py() == node[0] else 0
        held.append(batch.slice(0, more))
        if sum(part.num_rows for part in held) > most:
            rows = pa.Table.from_batches(held)
            while rows.num_rows > size:
                yield rows.slice(0, size), block
                rows, block = rows.slice(size), block + 1
            held = rows.combine_chunks().to_batches()
        if more < len(node):
            if block:
                yield pa.Table.from_batches(held), block
                held, block = [], 0
            last = max(more, int(np.searchsorted(node, node[-1])))
            yield pa.Table.from_batches([*held, batch.slice(more, last - more)]), None
            held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held), block or None


def _columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """The node, doc_id, class, set size, depth and sketch of each row."""
    plain = (rows.column(c).to_numpy() for c in ("node", "doc_id", "class", "n_shingles", "depth"))
    return *plain, np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(rows.num_rows, TOKENS // 2)


def _crowded_nodes(node: np.ndarray, label: np.ndarray, size: np.ndarray, sketch: np.ndarray, similarity: float) -> Iterator[slice]:
    """The nodes in which documents of different classes may be similar; small nodes are looked through all at once."""
    if not len(node):
        return
    starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    ends = np.append(starts[1:], len(node))
    span = np.repeat(ends, ends - starts)
    index = np.repeat(np.arange(len(starts)), ends - starts)
    crowded = ends - starts > SMALL_LEAF
    for step in range(1, SMALL_LEAF):
        first = np.flatnonzero(~crowded[index] & (np.arange(len(node)) + step < span))
        if not len(first):
            break
        other = first + step
        near = _similar(sketch[first], size[first], sketch[other], size[other], similarity) > 0
        crowded[index[first[near & (label[first] != label[other])]]] = True
    yield from (slice(*ends) for ends in zip(starts[crowded].tolist(), ends[crowded].tolist(), strict=True))


def _propose_links(similarity: float) -> Callable:
    """Propose the strongest link of each document in every small node.

    A node too deep to branch is compared in blocks, each with the first rows of the node; its documents are
    also paired with themselves, since not all their partners were tried.
    """

    def forest(doc: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, parent = np.zeros(len(doc)), np.full(len(doc), -1)
        outside = np.ones(len(doc), dtype=bool)
        for _ in range(len(doc)):
            k = int(np.argmax(np.where(outside, best, -1)))
            outside[k] = False
            near = _similar(sketch[k], size[k], sketch, size, similarity)
            closer = outside & (near > best)
            best[closer], parent[closer] = near[closer], k
        linked = parent >= 0
        return doc[linked], doc[parent[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None
        for rows, block in _node_runs(batches, LEAF_ROWS):
            node, doc, label, size, depth, sketch = _columns(rows)
            if block is None:
                found = [forest(doc[at], size[at], sketch[at]) for at in _crowded_nodes(node, label, size, sketch, similarity)]
            elif depth[0] < MAX_DEPTH:
                yield _pairs(doc, None, node, depth)
                continue
            else:
                if block == 0:
                    hub = doc[:HUB_ROWS], size[:HUB_ROWS], sketch[:HUB_ROWS]
                    found = [forest(doc, size, sketch), (doc, doc)]
                else:
                    found = [forest(*(np.concatenate(part) for part in zip(hub, (doc, size, sketch), strict=True))), (doc, doc)]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield _pairs(np.minimum(a, b), np.maximum(a, b), np.zeros(len(a), np.int64), np.full(len(a), _FINAL))

    return run


def _find_apart(similarity: float) -> Callable:
    """Find the documents of every small node that look similar to one of another class there."""

    def apart(label: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> np.ndarray:
        names, index, counts = np.unique(label, return_inverse=True, return_counts=True)
        found = np.zeros(len(label), dtype=bool)
        if len(names) > 1:
            for k in np.flatnonzero(index != counts.argmax()).tolist():
                near = (_similar(sketch[k], size[k], sketch, size, similarity) > 0) & (label != label[k])
                found |= near
                found[k] |= near.any()
        return found

    def parts(doc: np.ndarray, size: np.ndarray, node: np.int64) -> Iterator[pa.RecordBatch]:
        """The node as it is, or cut into pairs of blocks if its sets are too large for one task."""
        order = np.argsort(size, kind="stable")
        block = np.cumsum(size[order]) // BLOCK_SHINGLES
        if not len(order) or block[-1] < 2:
            yield _pairs(doc, None, np.full(len(doc), node), np.full(len(doc), _FINAL))
            return
        blocks = [order[block == n] for n in np.unique(block)]
        for k, one in enumerate(blocks):
            for n, two in enumerate(blocks[k + 1 :] or [one[:0]]):
                if not len(two) or size[one[-1]] >= similarity * size[two[0]] or n == 0:
                    both = np.append(one, two)
                    own = mix(np.array([node]).view(np.uint64) + np.uint64(1 + k * len(blocks) + n)).view(np.int64)
                    yield _pairs(doc[both], None, np.repeat(own, len(both)), np.full(len(both), _FINAL))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _node_runs(batches, LEAF_ROWS):
            node, doc, label, size, depth, sketch = _columns(rows)
            if block is None:
                for at in _crowded_nodes(node, label, size, sketch, similarity):
                    chosen = apart(label[at], size[at], sketch[at])
                    yield from parts(doc[at][chosen], size[at][chosen], node[at.start])
            elif depth[0] < MAX_DEPTH:
                yield _pairs(doc, None, node, depth)
            else:
                yield _pairs(doc, np.full(len(doc), block), node, np.full(len(doc), _BLOCK))

    return run


def _settle(percent: int) -> Callable:
    """Link the classes that meet in a node: one confirmed link for every two that it joins."""

    def links(doc: np.ndarray, label: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        size = np.array([len(s) for s in sets])
        starts = np.cumsum(size) - size
        names, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(names), dtype=bool)
        classes, label, counts = np.unique(label, return_inverse=True, return_counts=True)
        for k in np.flatnonzero(label != counts.argmax()).tolist():
            if (label == label[k]).all():
                return
            own = shingles[starts[k] : starts[k] + size[k]]
            held[own] = True
            shared = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            held[own] = False
            similar = 100 * shared >= percent * (size + size[k] - shared)
            for other in np.flatnonzero(similar & (label != label[k])).tolist():
                if label[other] != label[k]:
                    yield int(doc[k]), int(doc[other])
                    label[label == label[other]] = label[k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("node", "doc_id", "class", "shingles")), strict=True))
        for _, members in groupby(rows, key=lambda row: row[0].as_py()):
            doc, label, sets = zip(*((d.as_py(), c.as_py(), np.frombuffer(s.as_buffer(), np.uint64)) for _, d, c, s in members), strict=True)
            found = list(links(np.array(doc), np.array(label), list(sets)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])

    return run


def _pairs(a: np.ndarray, b: np.ndarray | None, node: np.ndarray, depth: np.ndarray) -> pa.RecordBatch:
    other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(a.astype(np.int64)), other, pa.array(node), pa.array(depth.astype(np.int32))], ["a", "b", "node", "depth"]
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                one, two = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.sort(np.concatenate((one, two)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")
