"""Links between embeddings against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from transitreach.llm import similar_vectors as similar


def vectors() -> list[tuple]:
    rng = np.random.default_rng(7)
    near = [centre + rng.normal(0, 0.02, 32) for centre in rng.normal(0, 0.2, (40, 32)) for _ in range(8)]
    rows = [(n, [float(x) for x in vector]) for n, vector in enumerate(near)]
    rows += [(1000 + n, rows[0][1]) for n in range(30)] + [(1100, [2 * x for x in rows[0][1]])]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(2000 + n, vector) for n, vector in enumerate(odd)] + [(None, rows[0][1]), (5, rows[5][1])]


def brute_force(rows: list[tuple]) -> list[tuple]:
    sound = [n is not None and bool(v) and None not in v and np.isfinite(v).all() and np.any(v) for n, v in rows]
    units = [np.array(v) / np.linalg.norm(v) if ok else None for ok, (_, v) in zip(sound, rows, strict=True)]
    links = [[j for j, b in enumerate(units) if j != k and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.95] for k, a in enumerate(units)]
    label = [n for n, _ in rows]
    for _ in rows:
        new = [min([label[k], *(label[j] for j in near)]) if near else label[k] for k, near in enumerate(links)]
        if new == label:
            break
        label = new
    return sorted(((n, len(near), c, n == c) for (n, _), near, c in zip(rows, links, label, strict=True)), key=repr)


def found(spark, rows: list[tuple]) -> list[tuple]:
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, n_links int").repartition(4)
    return sorted(map(tuple, similar.similar_vectors(frame).collect()), key=repr)


def test_links_equal_all_cosines(spark):
    assert found(spark, vectors()) == brute_force(vectors())


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ROWS", 3)
    assert found(spark, vectors()) == brute_force(vectors())


def test_no_vectors(spark):
    assert found(spark, []) == []
