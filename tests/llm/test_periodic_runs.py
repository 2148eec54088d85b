"""Periodic runs against a search of every period and start, on word sequences made up for the test."""

from __future__ import annotations

import random

from transitreach.llm.periodic_runs import COVER, COVER_SPAN, periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng: random.Random) -> str:
    letters = rng.choice(["a", "ab", "aAb", "abcdefghijklmnop"])
    words = rng.choices(letters, k=rng.randrange(60))
    for _ in range(rng.randrange(3)):
        words += (rng.choices(letters, k=rng.randrange(1, 50)) * rng.randrange(3, 9))[: rng.randrange(1, 400)]
    return "".join(word + rng.choice(" \t\n\x0b\r") for word in words)


def test_cover_has_every_difference():
    assert {(a - b) % COVER_SPAN for a in COVER for b in COVER} == set(range(COVER_SPAN))


def test_runs_equal_a_full_search(spark):
    rng = random.Random(11)
    texts = [repetitive_text(rng) for _ in range(400)]
    texts += [None, "", " \n", "one", "a b " * 40_000, "x y " * 6, "same " * 5, "same " * 6]
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {row["doc_id"]: row for row in periodic_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 10_000 else [(0, 80_000, 2)]
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in rows[n]["runs"]] == runs
        assert rows[n]["n_words"] == len(words)
        assert rows[n]["collapsed_text"] == " ".join(word for k, word in enumerate(words) if k not in repeated)
