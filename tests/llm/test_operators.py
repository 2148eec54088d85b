"""The corpus operators on small rows made up for the tests, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitreach.llm import language_model
from transitreach.llm.chat import rotate_perspectives
from transitreach.llm.exact_duplicates import exact_duplicates
from transitreach.llm.language_model import CountFilter, level, score_texts
from transitreach.llm.mixing import fit_rates, mix_to_targets
from transitreach.llm.near_duplicates import near_duplicates
from transitreach.llm.packing import pack
from transitreach.llm.quality_rules import apply_quality_rules
from transitreach.llm.repeated_passages import remove_repeats
from transitreach.llm.token_counts import token_counts
from transitreach.llm.toxicity import score_toxicity

WORDS = [a + b for a in ("ba", "co", "di", "fu", "gé") for b in ("n", "rt", "lo", "mm", "s", "X", "k'd", "z.")]
SCHEMA = "doc_id long, text string, rank int, digest string, score double"


def made_up_texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, a shared passage, blanks, nothing at all, and one very long text."""
    pick = random.Random(5)
    texts: dict[int, str | None] = {k: " ".join(pick.choices(WORDS, k=pick.randint(1, 90))) for k in range(40)}
    passage = " ".join(pick.choices(WORDS, k=70))
    for k in range(40, 52):
        words = texts[k - 40].split()
        words[len(words) // 2] = "changed"
        texts[k] = " ".join(words)
    texts |= {60: passage + " end", 61: "start\n" + passage, 62: None, 63: "", 64: " \t\n", 65: texts[0] + "  ", 66: texts[0]}
    texts[67] = "long " * 30_000
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1, "own", 0.5) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1))


def test_near_duplicate_classes(docs, texts):
    classes = {k: k for k in texts}
    sets = {k: shingles(t, 2) for k, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((classes[a], classes[b]))
            classes = {k: low if c == high else c for k, c in classes.items()}
    found = near_duplicates(docs, shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), classes[k], classes[k] == k) for k in texts
    }


def test_exact_duplicate_groups(docs, texts):
    bare = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t in texts.items()}
    for r in exact_duplicates(docs).collect():
        same = [k for k in texts if bare[k] == bare[r["doc_id"]]]
        keep = min(same, key=lambda k: (-len(texts[k] or ""), k))
        digest = hashlib.sha256(bare[keep].encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], keep, len(same), r["doc_id"] == keep, digest)


def test_repeated_passages_are_cut(docs, texts):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen: dict[bytes, int] = {}
    for text in raw.values():
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    for r in remove_repeats(docs).collect():
        text = raw[r["doc_id"]]
        cut = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                cut[k : k + 200] = b"\1" * 200
        assert bytes(r["kept_text"]) == bytes(b for b, gone in zip(text, cut, strict=True) if not gone)
        assert r["n_removed"] == sum(cut)


def test_packing_loses_no_token(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in pack(docs).collect():
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p for _, p in sorted(pieces[k])), dtype="<u4").tolist() == ids
    for parts in sequences.values():
        reached = 0
        for offset, length in sorted(parts):
            assert offset == reached
            reached += length
        assert reached <= 4096


def test_token_counts_equal_the_library(spark, docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = {100: "a<|endoftext|> b", 101: "  x \n\n  y  ", 102: "é́ 👩‍👧 12½"}
    more = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs.select("doc_id", "text").union(more)).collect()}
    assert found == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in (texts | odd).items()}


def test_filter_returns_the_level_of_every_count():
    counts = np.array([1, 2, 3, 10, 1000, 10**6])
    grams = np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    store = CountFilter(np.zeros((1, 4096), dtype=np.uint8))
    store.add(0, grams, level(counts))
    assert (np.abs(np.log(store.counts(grams) / counts)) <= np.log(1.5)).all()
    assert (store.counts(grams + np.uint64(1)) == 0).all()


def test_filter_grows_with_the_corpus(docs, monkeypatch):
    roomy = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    monkeypatch.setattr(language_model, "FILTER_BYTES", 256)
    for r in score_texts(docs, F.col("doc_id") % 7 == 2).collect():
        assert r["score"] == pytest.approx(roomy[r["doc_id"]], rel=0.03)


def labelled(spark, name: str):
    """Half of the texts carry a mark word; the label says which."""
    pick = random.Random(1)
    rows = [(k, " ".join(pick.choices(WORDS, k=60) + ["nasty", "#$%&*#$%&*#$%&*"] * 8 * (k % 2)), k % 2) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2] if name == "toxic" else 1 - r[2]) for r in rows if r[0] % 5], f"doc_id long, {name} int")


def test_toxicity_of_held_out_texts(spark):
    docs, labels = labelled(spark, "toxic")
    held_out = [r for r in score_toxicity(docs, labels).collect() if r["doc_id"] % 5 == 0]
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in held_out)


def test_quality_rules_reject_held_out_junk(spark):
    docs, labels = labelled(spark, "quality")
    held_out = [r for r in apply_quality_rules(docs, labels).collect() if r["doc_id"] % 5 == 0]
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) for r in held_out)


def test_mixture_meets_its_targets(spark):
    docs, labels = labelled(spark, "quality")
    domains = labels.selectExpr("doc_id", "if(quality = 1, 'prose', 'poor') as domain")
    rows = mix_to_targets(docs, domains, {"prose": 0.8, "poor": 0.2}).collect()
    prose, poor = (sum(r["tokens"] * r["posteriors"][k] * r["rate"] for r in rows) for k in (0, 1))
    assert abs(prose / (prose + poor) - 0.8) < 0.001


def test_scarce_poor_text_costs_no_prose(spark):
    rows = [(100, [0.999, 0.001])] * 995 + [(100, [0.01, 0.99])] * 5
    table = spark.createDataFrame(rows, "tokens long, posteriors array<double>")
    assert table.select(fit_rates(table, [0.97, 0.03], 1.0, whole=0).alias("rate")).where("rate < 1").count() == 0


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bo", None), (1, 3, None, "me"), (1, 1, "ann", "hi"), (2, 0, "system", "alone")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r["perspective"] for r in rows) == ["ann", "bo", "unknown"]
    for r in rows:
        assert [m["content"] for m in r["messages"]] == ["rules", "hi", "", "me"]
        spans = [r["text"][s["start"] : s["end"]] for s in r["trained_spans"]]
        assert spans == [m["content"] for m in r["messages"] if m["name"] == r["perspective"]]


def test_odd_rows_and_empty_tables(spark, docs, empty, texts):
    toxic, quality = (spark.createDataFrame([(1, 1), (2, 0), (3, None)], f"doc_id long, {name} int") for name in ("toxic", "quality"))
    domains = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, domain string")
    operators = [
        near_duplicates,
        exact_duplicates,
        remove_repeats,
        token_counts,
        lambda d: pack(d).where("start = 0 and offset >= 0").dropDuplicates(["doc_id"]),
        lambda d: score_texts(d, F.col("doc_id") % 7 == 2),
        lambda d: score_toxicity(d, toxic),
        lambda d: apply_quality_rules(d, quality),
        lambda d: mix_to_targets(d, domains, {"a": 0.5, "b": 0.5}),
    ]
    for operator in operators:
        assert operator(docs).count() == len(texts)
        assert operator(empty).count() == 0
