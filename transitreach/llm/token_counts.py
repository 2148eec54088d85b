"""Token counts of texts under a byte-level byte-pair vocabulary.

A count needs no token ids: it is the number of bytes less the number of merges.
Each distinct piece of text is merged once per worker, with a heap of adjacent pairs by rank
over a linked list of symbols.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from transitreach.llm.words import text_slices

#: The pre-tokenizer's split pattern of byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose count a worker remembers before it starts afresh.
CACHED_PIECES = 1_000_000

_counters: dict[int, "TokenCounter"] = {}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the `tokenizers` library would for the same definition."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        number = {token: n for token, n in model["model"]["vocab"].items()}
        self.letters = [number[letter] for letter in byte_letters()]
        self.merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[number[left], number[right]] = rank, number[left + right]
        self.split = regex.compile(SPLIT_PATTERN).findall
        special = [regex.escape(token["content"]) for token in model["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges that apply, always the lowest rank and leftmost first."""
        symbols = [self.letters[b] for b in piece.encode()]
        size = count = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank_of = self.merges.get
        heap = [(*found, k, pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if (found := rank_of(pair))]
        heapify(heap)
        while heap:
            _, joined, k, pair = heappop(heap)
            other = after[k]
            if other >= size or (symbols[k], symbols[other]) != pair:
                continue
            count -= 1
            symbols[k], symbols[other] = joined, -1
            after[k] = follower = after[other]
            if follower < size:
                before[follower] = k
                if found := rank_of(pair := (joined, symbols[follower])):
                    heappush(heap, (*found, k, pair))
            if (leader := before[k]) >= 0 and (found := rank_of(pair := (symbols[leader], joined))):
                heappush(heap, (*found, leader, pair))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; each special token in it counts as one."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        pieces, known = self.split(text), self.known
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > CACHED_PIECES:
                known.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = self.merged(piece)
            return sum(map(known.__getitem__, pieces))


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count the bytes and tokens of every whole text: `(doc_id, n_bytes, n_tokens)`, a row per input row.

    No begin or end token is counted. A null text counts as empty, with no token. Only `doc_id` and `text` are
    read. The tokenizer, a `tokenizers` file with a byte-level vocabulary, is `byte_bpe_50k.json` in TOKENIZER_DIR by default.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        counter = _counters.get(key) or _counters.setdefault(key, TokenCounter(definition.value))
        for batch in batches:
            for rows, content, offsets in text_slices(batch):
                text = content.tobytes()
                counts = [counter.count(text[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
