"""Exact BPE token counts by merging whole batches of words in rank order.

The distinct words of a batch lie in one ragged numpy array of symbols.  In
each step every word applies its lowest-ranked pair, at all its places at
once, until no word has a pair left; what remains is counted.  A pair made by
a merge always ranks after that merge, so this gives the tokens that merging
one place at a time gives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import pretokens
from rosterflow.llm.staging import text_of

_NO_RANK = np.iinfo(np.int64).max


class RankMerger:
    """Merges byte-level words into tokens."""

    def __init__(self, tokenizer: dict):
        vocab, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        self._size = len(vocab)
        self._byte_ids = np.array([vocab[c] for c in pretokens.byte_alphabet()], np.int64)
        pairs = np.array([vocab[a] * self._size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def counts(self, words: list[str]) -> list[int]:
        """Number of tokens of each non-empty word."""
        result = np.zeros(len(words), np.int64)
        for owner, _ in self._finished(words):
            result += np.bincount(owner, minlength=len(words))
        return result.tolist()

    def ids(self, words: list[str]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit numbers."""
        owners, symbols = map(np.concatenate, zip(*self._finished(words)))
        data = symbols[np.argsort(owners, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owners, minlength=len(words)))).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _finished(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Place of the word and token, for the words that each step leaves without a pair to merge."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(words))
        symbols = self._byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            per_word = np.diff(np.append(starts, len(symbols)))
            done = lowest == _NO_RANK
            final = np.repeat(done, per_word)
            if done.any():
                yield owner[final], symbols[final]
            at = np.flatnonzero((ranks == np.repeat(lowest, per_word)) & (ranks != _NO_RANK))
            at = at[_every_second(at)]
            symbols[at] = self._merged[ranks[at]]
            keep = ~final
            keep[at + 1] = False
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            # a merge changes only the pairs that its new symbol is part of
            at = np.cumsum(keep)[at] - 1
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self._pair_ranks(symbols, owner, changed)

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each of these places; none across words."""
        following = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self._size + symbols[following]
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        known = (self._pairs[found] == pairs) & (owner[at] == owner[following]) & (at < following)
        return np.where(known, self._ranks[found], _NO_RANK)


def _every_second(at: np.ndarray) -> np.ndarray:
    """Of places in direct succession (a a a), the first, third and so on: pairs must not overlap."""
    new_run = np.diff(at, prepend=-2) != 1
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    return (np.arange(len(at)) - run_start) % 2 == 0


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column (without NULLs) under a byte-level BPE vocabulary.

    ``tokenizer`` is the content of its file.  Special tokens found in a text
    count as one token each.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        settings = json.loads(tokenizer)
        splitter = pretokens.byte_level_splitter(settings)
        memo = pretokens.WordMemo(RankMerger(settings).counts)
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for row, special, words in pretokens.known_pieces(texts, splitter, memo):
                totals[row] += 1 if special else sum(map(memo.__getitem__, words))
            yield pd.Series(totals)

    return count(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every document; one narrow pass, no shuffle.

    NULL and empty texts have no bytes and no tokens.  Repeated rows stay.
    """
    return (docs.select(F.col(id_col), text_of(text_col).alias("text"))
            .select(id_col, F.octet_length("text").cast("bigint").alias("n_bytes"),
                    token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
