"""A dialogue of several parts, made up for the tests."""

from __future__ import annotations

from transitreach.llm.chat import CONTEXT_TURNS, PART_TURNS, rotate_perspectives


def test_further_parts_keep_instructions_and_context(spark):
    turns = [(1, 0, "system", "rules")] + [(1, k, "ann" if k % 2 else "bo", f"turn {k}") for k in range(1, 2 * PART_TURNS + 10)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["part"], r["perspective"]) for r in rows) == [(k, name) for k in range(3) for name in ("ann", "bo")]
    for r in rows:
        start = r["part"] * PART_TURNS
        seen = range(max(1, start - CONTEXT_TURNS), min(start + PART_TURNS, len(turns)))
        assert [m["content"] for m in r["messages"]] == ["rules"] + [f"turn {k}" for k in seen]
        own = [f"turn {k}" for k in seen if k >= start and (k % 2 == 1) == (r["perspective"] == "ann")]
        assert [m["content"] for m in r["messages"] if m["trained"]] == own
        assert [r["text"][s["start"] : s["end"]] for s in r["trained_spans"]] == own
