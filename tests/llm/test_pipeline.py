"""The whole corpus pipeline, with columns that clash with its own and with nothing to learn from."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Made up for the test: prose, copies and odd texts, then junk.
PROSE = [" ".join(f"{word}{n}" for word in "these lines speak of matters that no other document in this small corpus has to tell".split()) for n in range(30)]
TEXTS = [*PROSE, PROSE[0], PROSE[1] + " ", None, "", "word " * 5000, *(f"### $$$ {n} !! *** " * 9 for n in range(20))]


@pytest.mark.parametrize("labelled", [True, False])
def test_runs_on_odd_rows(spark, tmp_path, labelled):
    rows = [(n if n != 7 else None, text, "kept", n) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, chosen_key string, component_id int").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(n, int(n < 30), 0) for n in (*range(20), *range(35, 50))] if labelled else []
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {row["doc_id"] for row in packed.select("doc_id").distinct().collect()}
    assert {n for n in range(30) if n not in (0, 1, 7)} <= kept
    assert None in kept
    assert len(kept & {0, 30}) == len(kept & {1, 31}) == 1
