"""Near duplicates among embeddings, by Euclidean p-stable hashing.

Vectors are scaled to length 1, where a cosine is a distance. Random projections, cut into steps of one width, put a vector
into one bucket in each of several tables; close vectors share most buckets. Within a bucket all cosines are computed exactly.

A group of thousands of close vectors has millions of pairs, so no pair leaves its bucket: a bucket gives each vector's number
of links, and the smallest vector that it reaches there. A pair that meets in several tables counts in the first one only.
A large bucket is cut into blocks, and every two blocks are compared as a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.components import connected_components
from transitreach.llm.tables import save
from transitreach.llm.words import mix

#: Step that projections are cut into.
WIDTH = 2.0
#: Chance that a pair just close enough meets in some table.
RECALL = 0.999
#: Unrelated vectors that a bucket may hold on average.
STRANGERS = 128
BLOCK_ROWS = 2048
SEED = 20_231


def same_step(distance: float) -> float:
    """Chance that two vectors at this distance fall into the same step of a random projection."""
    x = WIDTH / distance
    return erf(x / sqrt(2)) - 2 / (sqrt(2 * pi) * x) * (1 - exp(-x * x / 2))


def table_sizes(n_vectors: int, cosine: float) -> tuple[int, int]:
    """How many projections a table has, and how many tables it takes for RECALL."""
    projections = max(2, ceil(log(max(n_vectors / STRANGERS, 1)) / -log(same_step(sqrt(2)))))
    meet = same_step(sqrt(max(2 - 2 * cosine, 1e-6))) ** projections
    return projections, ceil(log(1 - RECALL) / log(1 - meet)) if meet < 1 else 1


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is `cosine` or more, and class each with those it reaches over links.

    Returns `(vec_id, n_links, component_id, kept)` for every row of `vectors (vec_id, embedding)`: the number of other vectors
    linked directly, the smallest vec_id of the class, and whether this is the one. Cosines are computed in double precision.
    A vector that is null, empty, zero or holds a null or non-finite component links with nothing, nor does a row
    without vec_id, whose class is null; vectors of different lengths never link. Repeated rows are linked with each other.
    Other columns are ignored. A link is missed with a chance of at most 1 - RECALL.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    marked = rows.withColumn("linkable", F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False)))
    marked = save(marked.withColumn("direction", F.when(F.col("linkable"), F.col("embedding"))).drop("embedding"), "vectors")
    distinct = save(
        marked.where("linkable").groupBy("direction").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "directions"
    )
    projections, tables = table_sizes(distinct.count(), cosine)
    hashed = save(distinct.mapInArrow(_hash(projections, tables), _HASHED), "hashed")
    buckets = hashed.select("class_id", F.octet_length("unit").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    sizes = buckets.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    met = (
        buckets.join(sizes.select("table", "bucket", blocks.alias("blocks")), ["table", "bucket"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "class_id",
            "table",
            "block",
            F.xxhash64("size", "table", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("node"),
            (F.col("block") == F.col("other")).alias("whole"),
        )
    )
    compared = (
        met.join(hashed, "class_id")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare(cosine), "class_id long, n long, reached long")
    )
    compared = save(compared, "linked-vectors")
    linked = compared.groupBy("class_id").agg(F.sum("n").alias("n"))
    classes = connected_components(compared.select(F.col("class_id").alias("a"), F.col("reached").alias("b")))
    found = (
        distinct.join(linked, "class_id", "left")
        .join(classes.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select(
            F.col("direction").alias("found_direction"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return marked.join(found, F.col("direction") == F.col("found_direction"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


_HASHED = "class_id long, copies long, unit binary, keys binary, buckets array<int>"


def _hash(projections: int, tables: int):
    """The unit vectors, and their bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("direction").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == size))
                values = rows.column("direction").flatten().to_numpy().reshape(-1, size)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                if size not in turns:
                    random = np.random.default_rng(SEED)
                    turns[size] = random.standard_normal((size, tables * projections)), random.random(tables * projections)
                direction, shift = turns[size]
                steps = np.floor(unit @ direction / WIDTH + shift).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
                key = np.full(steps.shape[:2], size, dtype=np.uint64)
                for k in range(projections):
                    key = mix(key * np.uint64(3) + steps[:, :, k])
                keys = key.astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("class_id").cast(pa.int64()),
                        rows.column("copies"),
                        pa.array([row.tobytes() for row in unit], pa.binary()),
                        pa.array([row.tobytes() for row in keys], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * tables, pa.int32()), pa.array(keys.ravel())),
                    ],
                    ["class_id", "copies", "unit", "keys", "buckets"],
                )

    return run


def _compare(cosine: float):
    """What each vector links with in a bucket, or in two blocks of one."""

    def links(table: int, block: np.ndarray, whole: np.ndarray, unit: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of linked rows that did not meet in an earlier table."""
        left = np.arange(len(unit)) if whole[0] else np.flatnonzero(block == block.min())
        right = left if whole[0] else np.flatnonzero(block != block.min())
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        if whole[0]:
            a, b = a[a < b], b[a < b]
        for earlier in range(table):
            new = keys[a, earlier] != keys[b, earlier]
            a, b = a[new], b[new]
        return a, b

    def node(rows: pa.Table) -> pa.RecordBatch | None:
        unit = rows.column("unit").to_pylist()
        unit = np.frombuffer(b"".join(unit)).reshape(len(unit), -1)
        keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), dtype=np.int32).reshape(len(unit), -1)
        whole = rows.column("whole").to_numpy()
        a, b = links(rows.column("table")[0].as_py(), rows.column("block").to_numpy(), whole, unit, keys)
        if not len(a):
            return None
        name, copies = rows.column("class_id").to_numpy(), rows.column("copies").to_numpy()
        n = np.zeros(len(unit), dtype=np.int64)
        np.add.at(n, a, copies[b])
        np.add.at(n, b, copies[a])
        reached = name.copy()
        while (reached[a] != reached[b]).any():
            least = np.minimum(reached[a], reached[b])
            np.minimum.at(reached, a, least)
            np.minimum.at(reached, b, least)
        linked = n > 0
        return pa.RecordBatch.from_arrays([pa.array(name[linked]), pa.array(n[linked]), pa.array(reached[linked])], ["class_id", "n", "reached"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column("node").to_numpy()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                if held and first < last and held[-1].column("node")[0].as_py() != names[first]:
                    if (found := node(pa.Table.from_batches(held))) is not None:
                        yield found
                    held = []
                if first < last:
                    held.append(batch.slice(first, last - first))
        if held and (found := node(pa.Table.from_batches(held))) is not None:
            yield found

    return run
