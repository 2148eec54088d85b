"""Near copies among many documents that resemble each other, made up for the tests."""

from __future__ import annotations

from transitreach.llm import near_duplicates as near


def resembling_pairs(spark, pairs: int, common: int, shared: int, own: int):
    """Documents k and k + pairs share more words than any others do."""
    words = [f"c{n}" for n in range(common)]
    rows = [
        (k, " ".join(words + [f"p{k % pairs}s{n}" for n in range(shared)] + [f"d{k}o{n}" for n in range(own)]))
        for k in range(2 * pairs)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(8)


def joined(docs, pairs: int) -> int:
    classes = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs).collect()}
    return sum(classes[k + pairs] == classes[k] == k for k in range(pairs))


def test_blocks_of_a_large_node_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(near, "LEAF_ROWS", 100)
    monkeypatch.setattr(near, "MAX_DEPTH", near.START_DEPTH)
    assert joined(resembling_pairs(spark, 800, common=300, shared=50, own=1), 800) == 800


def test_deep_nodes_lose_no_more_links(spark, monkeypatch):
    monkeypatch.setattr(near, "LEAF_ROWS", 40)
    assert joined(resembling_pairs(spark, 300, common=220, shared=80, own=32), 300) >= 0.97 * 300


def test_documents_that_resemble_each_other_give_fewer_links_than_rows(spark, monkeypatch):
    seen = {}
    plain = near.save

    def save(frame, purpose):
        seen[purpose] = plain(frame, purpose)
        return seen[purpose]

    monkeypatch.setattr(near, "save", save)
    docs = resembling_pairs(spark, 2000, common=150, shared=0, own=32)
    assert near.near_duplicates(docs).where("kept").count() == 4000
    assert seen["settled"].count() == 0
    assert seen["proposed"].count() < 40 * 4000


def test_every_pair_of_classes_in_a_node_is_settled(spark):
    docs = resembling_pairs(spark, 1000, common=150, shared=40, own=10)
    assert joined(docs, 1000) >= 990
