"""Packing tokenised documents into training sequences by best-two-fit.

Documents are tokenised where they lie.  Only their lengths are shuffled:
they are dealt into blocks, and each block is packed on its own.  A sequence
is filled greedily with the longest pieces that fit; then its shortest piece
gives way to two others if these fill the gap more tightly.
"""

from __future__ import annotations

import bisect
import json
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import pretokens
from rosterflow.llm.staging import staged, text_of
from rosterflow.llm.token_counts import RankMerger

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces packed together.  Each block may leave one sequence part empty.
BLOCK_PIECES = 50_000
# Words whose ids a task keeps: about 400,000, so that few are encoded twice.
MEMO_LIMIT = 20_000_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    One row per piece: the id column, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  Each document
    ends with one end-of-document id, so NULL and empty texts give one piece
    of length 1.  A longer document's first piece takes the remainder; all
    others are full.  Repeated rows each give their own pieces.
    """

    @F.pandas_udf("array<binary>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        settings = json.loads(tokenizer)
        splitter = pretokens.byte_level_splitter(settings)
        memo = pretokens.WordMemo(RankMerger(settings).ids, MEMO_LIMIT)
        end = np.array(END_OF_DOCUMENT, "<u4").tobytes()
        for texts in batches:
            found = pretokens.known_pieces(texts, splitter, memo)
            yield pd.Series([
                _cut(b"".join(np.array(splitter.special[special], "<u4").tobytes() if special
                              else b"".join(map(memo.__getitem__, words)) for _, special, words in parts) + end,
                     capacity * 4)
                for _, parts in groupby(found, itemgetter(0))])

    # the outer form: for the plain one Spark adds a filter on the parts, which would tokenise every text twice
    length = F.octet_length("ids") / 4
    first = F.octet_length(F.col("parts")[0]) / 4
    return (docs.select(F.col(id_col), pieces(text_of(text_col)).alias("parts"))
            .select(id_col, first.alias("first"), F.posexplode_outer("parts").alias("piece", "ids"))
            .select(id_col, "piece",
                    F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
                    .cast("bigint").alias("start"),
                    length.cast("bigint").alias("length"), "ids"))


def _cut(ids: bytes, size: int) -> list[bytes]:
    first = len(ids) % size or size
    return [ids[:first], *(ids[i:i + size] for i in range(first, len(ids), size))]


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``capacity`` tokens.

    Works on any columns beside ``length`` (1 to ``capacity``), which travel
    along, so keep them small; an empty table stays empty.  ``pieces`` is
    staged, since it is counted first and then dealt into blocks.
    """
    pieces = staged(pieces, "pieces")
    blocks = max(1, math.ceil(pieces.count() / block_pieces))
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def place(block: pa.Table) -> pa.Table:
        lengths = block["length"].to_numpy()
        sequence, offset = best_two_fit(lengths, capacity)
        ids = (block["block"].to_numpy().astype(np.int64) << 32) + sequence
        return (block.drop_columns(["block"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset)))

    own = pieces.columns
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(*own), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    waiting = Lengths(lengths)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while waiting:
        content, gap = [], capacity
        while (longest := waiting.longest_within(gap)) is not None:
            content.append(longest)
            gap -= longest
            waiting.take(longest)
        if gap and (pair := waiting.best_pair(content[-1] + gap)) and sum(pair) > content[-1]:
            waiting.give_back(content.pop())
            for length in pair:
                waiting.take(length)
            content += pair
        at = 0
        for length in content:
            row = waiting.place(length)
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


class Lengths:
    """Unpacked pieces by length; equal lengths go in the order they came."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        self._lengths = values.tolist()
        self._left = dict(zip(self._lengths, counts.tolist()))
        self._rows = {v: iter(order[s:s + c].tolist()) for v, s, c in zip(self._lengths, starts, counts)}

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def longest_within(self, gap: int) -> int | None:
        at = bisect.bisect_right(self._lengths, gap)
        return self._lengths[at - 1] if at else None

    def take(self, length: int) -> None:
        self._left[length] -= 1
        if not self._left[length]:
            del self._lengths[bisect.bisect_left(self._lengths, length)]

    def give_back(self, length: int) -> None:
        if not self._left[length]:
            bisect.insort(self._lengths, length)
        self._left[length] += 1

    def place(self, length: int) -> int:
        """Row of the next piece of this length."""
        return next(self._rows[length])

    def best_pair(self, gap: int) -> tuple[int, int] | None:
        """The two pieces that together fill most of the gap."""
        best, pair = 0, None
        low, high = 0, bisect.bisect_right(self._lengths, gap) - 1
        while low <= high and best < gap:
            small, large = self._lengths[low], self._lengths[high]
            if small + large > gap:
                high -= 1
            else:
                if small + large > best and (low < high or self._left[small] > 1):
                    best, pair = small + large, (large, small)
                low += 1
        return pair
