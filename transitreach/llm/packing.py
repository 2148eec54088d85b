"""Packing of tokenised documents into training sequences of equal cost.

Attention makes a long document cost more than its tokens, so sequences of equal
length may take unequal time. Documents are assigned in descending cost, each to
the cheapest sequence that still has room for it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.token_counts import byte_letters
from transitreach.llm.words import text_slices

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Cost of a document of n tokens: n + n**2 / ATTENTION_TOKENS, the ratio in a transformer 1,024 wide.
ATTENTION_TOKENS = 6144
#: Bytes of text that are packed together, about 600 sequences.
GROUP_BYTES = 8 << 20
#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 500_000

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder(dict):
    """Encodes texts word by word, for byte-level tokenizers that lower-case, drop white space and never join words.

    As a dict it maps the UTF-8 words seen so far to their ids, as 32-bit little-endian integers.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self.encode_word(word)
        return ids

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one word. A run of Latin letters is one piece for the model, and so are the stops after it."""
        letters = word.rstrip(b".,!?")
        if letters.isalpha():  # ASCII letters stand for themselves in the vocabulary
            piece = letters.lower().decode()
        elif (text := letters.decode()).isalpha() and max(text) < "\u0130":
            piece = text.lower().encode().decode("latin-1").translate(self.letters)
        else:
            return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        ids = array("I", [token.id for token in self.split(piece)])
        if len(letters) < len(word):
            ids.extend(token.id for token in self.split(word[len(letters) :].decode()))
        return ids.tobytes()


def assign(lengths: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents, the costliest first, each in the cheapest sequence that has room for it.

    Yields `(document, start, length, sequence, offset)`. There are just as many sequences as the
    tokens need; a document that fits in none is cut to fill the emptiest.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            sequence = int(np.where(room >= left, cost, np.inf).argmin())
            if room[sequence] < left:
                sequence = int(room.argmax())
            length = min(left, int(room[sequence]))
            yield document, start, length, sequence, capacity - int(room[sequence])
            room[sequence] -= length
            cost[sequence] += length + length**2 / ATTENTION_TOKENS
            start, left = start + length, left - length


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents, end each with END_ID, and pack all ids into sequences of `capacity` tokens.

    Returns one row per piece: `(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`. `start`
    counts the ids of the document before the piece, `offset` those of the sequence; `ids` holds the piece
    as 32-bit little-endian integers. Each id of each row lies in one piece. Pieces of a full sequence's
    length are split off at once; hashing spreads what remains over groups that are packed apart, each with less than one
    sequence of padding. A null or empty text is its end id alone. Only `doc_id` and `text` are read.
    The tokenizer, a `tokenizers` file, must drop white space; it is `word_bpe_49k.json` in TOKENIZER_DIR by default.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(definition.value))
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                out: list[tuple] = []
                text = content.tobytes()
                for doc_id, first, last in zip(rows.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    ids = encoder.encode(text[first:last]) + end
                    for at in range(0, len(ids), 4 * capacity):
                        out.append((doc_id, at // 4, len(ids) // 4, ids[at : at + 4 * capacity]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["doc_id", "start", "doc_tokens", "ids"],
                )

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        ids = rows.column("ids").to_pylist()
        lengths = np.array([len(x) // 4 for x in ids])
        placed = np.array(list(assign(lengths, capacity)), dtype=np.int64).reshape(-1, 5)
        document, start, length, sequence, offset = placed.T
        taken = rows.select(["doc_id", "start", "doc_tokens"]).take(pa.array(document))
        return pa.table(
            {
                "doc_id": taken.column("doc_id"),
                "start": pa.array(taken.column("start").to_numpy() + start),
                "length": pa.array(length),
                "doc_tokens": taken.column("doc_tokens"),
                "sequence_id": pa.array((key[0].as_py() << 32) + sequence),
                "offset": pa.array(offset),
                "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)], pa.binary()),
            }
        )

    pieces = docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id long, start long, doc_tokens long, ids binary")
    return (
        pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
        .groupBy("pack")
        .applyInArrow(
            fill,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
