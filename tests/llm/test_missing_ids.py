"""Documents without a doc_id, made up for the tests."""

from __future__ import annotations

from corpus_pipeline import drop_exact_copies, drop_near_copies
from transitreach.llm.exact_duplicates import exact_duplicates

ROWS = [(None, "one text"), (7, "one text"), (8, "one text"), (None, "another text"), (9, "a third text"), (None, None)]


def test_a_missing_id_never_wins_over_an_id(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    kept = [(r["doc_id"], r["keep_id"]) for r in exact_duplicates(docs).where("kept").collect()]
    assert sorted(kept, key=str) == [(7, 7), (9, 9), (None, None), (None, None)]


def test_no_text_is_lost_with_its_id(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    kept = drop_exact_copies(spark, docs, "")
    expected = {(7, "one text"), (None, "another text"), (9, "a third text"), (None, None)}
    assert {tuple(r) for r in kept.collect()} == expected and kept.count() == 4
    assert {tuple(r) for r in drop_near_copies(spark, kept, "").collect()} == expected
