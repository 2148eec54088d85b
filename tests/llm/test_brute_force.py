"""Statistics, base language model and nearest examples against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitreach.llm.language_model import score_texts
from transitreach.llm.text_statistics import with_statistics
from transitreach.llm.toxicity import BLOCK, NEIGHBOURS, ExampleIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Few different words, so that windows, lines and words repeat, with blanks and symbols of all kinds."""
    pick = random.Random(11)
    words = ["a", "B", "żó", "x#1", "<|>", "&", " ", "Éa", "don't", "👩‍👧"]
    texts: dict[int, str | None] = {}
    for k in range(120):
        parts = [pick.choice(words[: 2 + k % 9]) + pick.choice([" ", " ", "\n", "\t ", "\r\n", "\v", "\n\n"]) for _ in range(k)]
        texts[k] = "".join(parts)
    return texts | {200: None, 201: "", 202: " \n\t", 203: "same line\nsame line\n same line\nsame line", 204: "ab " * 5_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def test_statistics(docs, texts):
    for r in with_statistics(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)


def test_base_language_model(docs, texts):
    def tokens(text: str | None) -> list[str | None]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*WORD.findall(lowered), None]

    counts = Counter(t for k, text in texts.items() if k % 7 != 2 for t in tokens(text))
    total = sum(counts.values())
    rows = score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tokens(texts[r["doc_id"]])
        assert r["held_out"] == (r["doc_id"] % 7 == 2)
        assert (r["n_tokens"], r["train_tokens"]) == (len(found), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in found)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(2)
    size, terms = 3 * BLOCK + 17, 60
    rows = []
    for k in range(size):
        term = np.sort(rng.choice(terms, rng.integers(0, 12), replace=False)).astype(np.int64)
        rows.append((k, k % 2, term, rng.integers(1, 9, len(term)), int(rng.integers(len(term), 400))))
    index = ExampleIndex(np.arange(terms, dtype=np.uint64), rng.random(terms) * 3 + 0.1, rows)

    def dense(row) -> np.ndarray:
        out = np.zeros(terms + 1)
        term, weight = index.vector(*row[2:])
        out[term] = weight
        return out

    entries = np.zeros((len(index.size), terms + 1))
    number = {doc_id: entry for entry, doc_id in enumerate(index.doc_id.tolist())}
    for row in rows:
        if row[0] in number:
            entries[number[row[0]]] = dense(row)
    for row in rows[::20]:
        found, cosine = index.nearest(*index.vector(*row[2:]))
        every = entries @ dense(row)
        best = np.sort(every)[::-1][:NEIGHBOURS]
        # The index keeps weights to three decimals.
        assert cosine == pytest.approx(best, abs=3e-3)
        assert every[found] == pytest.approx(cosine, abs=3e-3)
