"""Encoding texts with a word-level BPE vocabulary, and decoding the ids.

Each distinct word is encoded once: its symbols form a doubly linked list, a
priority queue holds the merge rank of every neighbouring pair, and entries
whose symbols have changed since are skipped when they come up.  Decoding
joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import pretokens
from rosterflow.llm.staging import text_of

# Split pattern of the vocabulary: contractions, words, single digits, signs; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Documents encoded at a time.
PORTION_DOCS = 500


class WordEncoder:
    """Encodes and decodes single words of a vocabulary with an end-of-word suffix."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.strings = {i: s for s, i in vocab.items()} | {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        self._inner = [vocab[c] for c in pretokens.byte_alphabet()]
        self._last = [vocab[c + end] for c in pretokens.byte_alphabet()]
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}

    def encode(self, word: str) -> list[int]:
        """Token ids of one non-empty word."""
        data = word.encode()
        symbols: list[int | None] = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        before, after = list(range(-1, len(data) - 1)), list(range(1, len(data) + 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (found := self._merges.get((symbols[left], symbols[right]))):
                heapq.heappush(queue, (found[0], left, symbols[left], symbols[right], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, left, first, second, merged = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != first or right >= len(symbols) or symbols[right] != second:
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s is not None]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, joined by spaces."""
        return " ".join(self.strings[i] for i in ids)


def normalised(text: str) -> str:
    """Composed, lower-case text; every character is lowered on its own, so a final sigma is no exception."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _tools(tokenizer: str) -> tuple[pretokens.TextSplitter, pretokens.WordMemo]:
    """Splitter of a vocabulary, and a memo of each word's ids (as bytes) and decoded string."""
    settings = json.loads(tokenizer)
    encoder = WordEncoder(settings)

    def both(words: list[str]) -> Iterator[tuple[bytes, str]]:
        for word in words:
            ids = encoder.encode(word)
            yield np.array(ids, np.int32).tobytes(), encoder.decode(ids)

    return pretokens.TextSplitter(settings, WORD_PATTERN, normalised), pretokens.WordMemo(both)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document (``ids``) and the text they decode to (``decoded``); one narrow pass, no shuffle.

    ``tokenizer`` is the content of the vocabulary's file.  NULL and empty
    texts give no ids and an empty text.  Repeated rows stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, memo = _tools(tokenizer)
        for batch in batches:
            # what a few documents need is released before the next ones are read
            for start in range(0, len(batch), PORTION_DOCS):
                part = batch.slice(start, PORTION_DOCS)
                ids, decoded = [], []
                for _, pieces in groupby(pretokens.known_pieces(part["text"].to_pylist(), splitter, memo), itemgetter(0)):
                    found = []
                    for _, special, words in pieces:
                        found += ([(np.int32(splitter.special[special]).tobytes(), special)] if special
                                  else map(memo.__getitem__, words))
                    ids.append(np.frombuffer(b"".join(i for i, _ in found), np.int32))
                    decoded.append(" ".join(string for _, string in found))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
