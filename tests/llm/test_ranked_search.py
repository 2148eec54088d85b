"""Ranked search against a score of every document for every query, on texts made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

from transitreach.llm import ranked_search as search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = (
    [(n, f"apple pear {'plum ' * (n % 4)}") for n in range(40, 0, -1)]
    + [(100, "Apple, APPLE; pear!"), (101, "żółć Żółć apple"), (102, None), (103, ""), (104, " \t-- "), (105, "fig " * 3000 + "kiwi"), (106, "fig"), (106, "fig"), (107, "other words")]
)
QUERIES = [(1, "apple plum plum"), (2, "żółć"), (3, "kiwi fig"), (4, None), (5, "unheard"), (6, "Other, words"), (None, "apple")]


def terms(text: str | None) -> list[str]:
    lower = {code: code + 32 for code in range(65, 91)}
    return [term.translate(lower) for term in TERM.findall(text or "")]


def brute_force(docs, queries, top: int) -> list[tuple]:
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = Counter(term for _, bag in bags for term in bag)
    n_docs, n_terms = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    found = []
    for item, text in queries:
        scored = []
        for doc_id, bag in bags:
            norm = 100 - 25 + 25 * sum(bag.values()) * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms(text) if t in bag}
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * norm)) for t in terms(text) if t in bag)
            scored += [(-score, doc_id)] if score > 0 else []
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top]) if item is not None]
    return sorted(found)


def search_all(spark, docs, queries, top: int) -> list[tuple]:
    documents = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, score int, bag string").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, search.ranked_search(documents, items, top).collect()))


def test_equals_scores_of_all_documents(spark):
    assert search_all(spark, DOCS, QUERIES, 20) == brute_force(DOCS, QUERIES, 20)


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CELLS", 1)
    monkeypatch.setattr(search, "SCORED_CELLS", 1)
    assert search_all(spark, DOCS, QUERIES, 3) == brute_force(DOCS, QUERIES, 3)


def test_nothing_to_search(spark):
    assert search_all(spark, [], QUERIES, 20) == []
    assert search_all(spark, DOCS, [], 20) == []
