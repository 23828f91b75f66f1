"""Collocations: phrases whose words occur together more often than their parts suggest.

Every place in a text is a suffix of up to ``MAX_WORDS`` words.  Suffixes are
put in an order of their words and dealt in stretches of it, so that those with
a common start meet in one stretch, or in neighbouring ones if they are many.
There, suffix pointers go through a multikey three-way quicksort: the size of an
equal partition is the count of the phrase it shares, and partitions too small
to hold a frequent phrase are abandoned.

There are nearly as many suffixes as words, and each repeats the next four, so
they travel packed: a common word takes two bytes.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterflow.llm.staging import attach_groups, staged, text_of

MAX_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
UNKNOWN = "und"
# Suffixes sorted at a time, at most about, and words looked at for each such stretch to find where it starts.
TASK_SUFFIXES = 1_000_000
TASK_SAMPLE = 2000
# Texts looked at for that at least, as texts may be few and long.
LEAST_SAMPLE = 1000
# Numbers from here on don't fit into two bytes; common words have smaller ones.
WIDE = (1 << 16) - 1
# Bits of each word that set a suffix's place in the order.
PLACE_BITS = 12
# Words whose codes are kept, and characters of text cut into suffixes at a time.
MOST_KNOWN_WORDS = 500_000
PORTION_BYTES = 4_000_000
# Bits of the filter that knows frequent words: a fixed size, so it lets more rare words pass in a larger corpus.
FILTER_BITS = 1 << 24

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PLAIN = bytes.maketrans(_BREAKS + b"\t" + _UPPER, b"." * len(_BREAKS) + b" " + _LOWER)


def words_and_breaks(text: str) -> list[bytes]:
    """Words of a text in lower case (A-Z only), with ``.`` where a phrase cannot go on."""
    # no white space but the blank is left here
    return text.encode().translate(_PLAIN).replace(b".", b" . ").split()


def code(language: str, word: bytes) -> int:
    """A 64-bit number for a word of a language, as ``xxhash64(language, word)`` gives it in Spark."""
    value = xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(language, 42))
    return value - (1 << 64) if value >> 63 else value


def word_counts(docs: DataFrame) -> DataFrame:
    """``language``, ``word``, its ``code`` and ``count``; NULL as the word counts all words of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            keys = [(language, word, n) for language, counts in found.items() for word, n in counts.items()]
            words = [None if word is None else word.decode() for _, word, _ in keys]
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array(words, pa.string()),
                 pa.array([k[2] for k in keys], pa.int64())], ["language", "word", "count"])

        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
                words = words_and_breaks(text)
                counts = found.setdefault(language, Counter())
                counts.update(words)
                counts[None] += len(words) - counts.pop(b".", 0)
            if sum(map(len, found.values())) > MOST_KNOWN_WORDS:
                yield rows()
                found.clear()
        yield rows()

    # most words are rare, so their codes are worked out after the shuffle
    return (docs.mapInArrow(count, "language string, word string, count bigint")
            .groupBy("language", "word").agg(F.sum("count").alias("count"))
            .select("language", "word", F.when(F.col("word").isNotNull(), F.xxhash64("language", "word")).alias("code"), "count"))


def frequent_filter(words: DataFrame) -> np.ndarray:
    """Bits set for the codes of ``words``; at most 2 MB reach Spark's driver, however many words there are."""
    bit = F.pmod("code", F.lit(FILTER_BITS))
    found = words.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(code, {FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"]] = found["bits"]
    return bits


def common_codes(words: DataFrame) -> np.ndarray:
    """Codes of the commonest words, those that occur most first: less than ``WIDE``, however many words there are."""
    size = F.floor(F.log2("count") * 16)
    sizes = words.groupBy(size.alias("size")).agg(F.count("*").alias("words")).toPandas().sort_values("size", ascending=False)
    fitting = sizes["size"][sizes["words"].cumsum() < WIDE]
    if fitting.empty:
        return np.zeros(0, np.int64)
    found = words.where(size >= int(fitting.min())).select("count", "code").toPandas()
    return found.sort_values(["count", "code"], ascending=False)["code"].to_numpy(np.int64)


class _Numbers(dict):
    """Number of each word of a language: its rank from 1 if it is common, else its code.

    0 for breaks and for words that are surely rare.
    """

    def __init__(self, language: str, bits: np.ndarray, ranks: dict[int, int]):
        super().__init__({b".": 0})
        self._language, self._bits, self._ranks = language, bits, ranks

    def __missing__(self, word: bytes) -> int:
        value = code(self._language, word)
        at = value % FILTER_BITS
        self[word] = value = self._ranks.get(value, value) if int(self._bits[at >> 6]) >> (at & 63) & 1 else 0
        return value


def places(words: np.ndarray) -> np.ndarray:
    """Place of each suffix in the order; those that start with the same words lie together.

    ``words`` has one row for each place in a suffix.
    """
    return functools.reduce(lambda place, row: place << PLACE_BITS | row & (1 << PLACE_BITS) - 1, words, np.int64(0))


def suffix_table(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of two words or more of a row of numbers, in order, and their places; 0 ends a suffix.

    Has one row for each place in a suffix, and one for how often it occurs.
    """
    words = np.zeros((MAX_WORDS, len(numbers)), np.int64)
    words[0] = numbers
    for k in range(1, MAX_WORDS):
        words[k, :-k] = np.where(words[k - 1, :-k] != 0, numbers[k:], 0)
    words = words[:, words[1] != 0]
    place = places(words)
    order = np.argsort(place)
    words, place = words[:, order], place[order]
    # where different suffixes share a place, one may come twice
    new = np.ones(len(order), bool)
    new[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return np.vstack([words[:, starts], np.diff(np.append(starts, len(order)))]), place[starts]


def packed(table: np.ndarray) -> tuple[bytes, bytes]:
    """Numbers in two bytes each, and in eight those that need them."""
    wide = (table < 0) | (table >= WIDE)
    return np.where(wide, WIDE, table).astype(np.uint16).tobytes(), table[wide].tobytes()


def unpacked(narrow: bytes, wide: bytes) -> np.ndarray:
    """The suffix table that was ``packed``."""
    table = np.frombuffer(narrow, np.uint16).astype(np.int64)
    table[table == WIDE] = np.frombuffer(wide, np.int64)
    return table.reshape(MAX_WORDS + 1, -1)


Phrase = tuple[int, ...]


def frequent_phrases(words: Sequence[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[Phrase, int]]:
    """Phrases of two words or more that begin at least ``least`` of the suffixes, by multikey three-way quicksort.

    ``words`` has one array for each place in a suffix.
    """
    waiting: list[tuple[np.ndarray, Phrase]] = [(np.arange(len(weights)), ())]
    while waiting:
        pointers, phrase = waiting.pop()
        if weights[pointers].sum() < least:
            continue
        keys = words[len(phrase)][pointers]
        pivot = keys[len(keys) // 2]
        waiting += [(pointers[keys < pivot], phrase), (pointers[keys > pivot], phrase)]
        equal = pointers[keys == pivot]
        count = int(weights[equal].sum())
        if pivot and count >= least:
            longer = (*phrase, int(pivot))
            if phrase:
                yield longer, count
            if len(longer) < len(words):
                waiting.append((equal, longer))


def shared_phrases(words: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> Iterator[tuple[Phrase, int]]:
    """Number of suffixes here for each phrase that may also start suffixes beyond the ``edges`` of a stretch."""
    place = places(words)
    for length in range(2, MAX_WORDS):
        rest = PLACE_BITS * (MAX_WORDS - length)
        near = np.isin(place >> rest, edges >> rest)
        yield from ((p, n) for p, n in frequent_phrases(words[:length, near], weights[near], 1) if len(p) == length)


def suffix_tables(batches: Iterator[pa.RecordBatch], bits: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``suffix_table`` of each portion of the texts, cut at breaks and rare words."""
    ranks = {value: rank for rank, value in enumerate(common.tolist(), 1)}
    known: dict[str, _Numbers] = {}
    waiting, size = [], 0
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
            if language not in known or len(known[language]) > MOST_KNOWN_WORDS:
                known[language] = _Numbers(language, bits, ranks)
            words = [*words_and_breaks(text), b"."]
            waiting.append(np.fromiter(map(known[language].__getitem__, words), np.int64, len(words)))
            size += len(text)
            if size > PORTION_BYTES:
                yield suffix_table(np.concatenate(waiting))
                waiting, size = [], 0
    if waiting:
        yield suffix_table(np.concatenate(waiting))


def phrase_counts(docs: DataFrame, words: DataFrame, total: int, least: int) -> DataFrame:
    """``phrase`` (codes) and ``count`` of all phrases that occur at least ``least`` times in ``docs``.

    ``words`` has the words that occur as often, staged, and ``total`` is the number of all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent_filter(words), common_codes(words)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in suffix_tables(batches, *shared.value):
            yield pa.RecordBatch.from_arrays([pa.array(found[::16])], ["place"])

    # a sample of texts tells where stretches start; it decides their sizes, not what is counted
    stretches = total // TASK_SUFFIXES + 1
    starts = np.zeros(0, np.int64)
    if stretches > 1:
        share = max(stretches * TASK_SAMPLE / total, LEAST_SAMPLE / docs.count())
        sample = docs.sample(min(1.0, share), seed=1).mapInArrow(place, "place bigint")
        shares = [k / stretches for k in range(1, stretches)]
        starts = np.unique(np.array(sample.agg(F.percentile_approx("place", shares, 20 * stretches)).first()[0] or [], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, found in suffix_tables(batches, *shared.value):
            parts = np.split(table, np.searchsorted(found, starts), axis=1)
            rows = [(k, *packed(part)) for k, part in enumerate(parts) if part.size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))],
                ["stretch", "narrow", "wide"])

    def sort(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        stretch, common = key[0].as_py(), shared.value[1]
        table = np.concatenate([unpacked(*r) for r in zip(rows["narrow"].to_pylist(), rows["wide"].to_pylist())], axis=1)
        words, weights = table[:-1], table[-1]
        found = dict(frequent_phrases(words, weights, least))
        found |= shared_phrases(words, weights, starts[max(stretch - 1, 0):stretch + 1])
        codes = [[int(common[n - 1]) if 0 < n < WIDE else n for n in phrase] for phrase in found]
        return pa.table({"phrase": pa.array(codes, pa.list_(pa.int64())), "count": pa.array(list(found.values()), pa.int64())})

    return (docs.mapInArrow(deal, "stretch int, narrow binary, wide binary")
            .groupBy("stretch").applyInArrow(sort, "phrase array<bigint>, count bigint")
            .groupBy("phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def _matched(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of staged ``rows`` with one row of ``values`` per ``key``, whatever a key's share of the rows."""
    used = rows.groupBy(key).agg(F.count("*").alias("uses")).join(values, key)
    return attach_groups(rows, staged(used, "matched-values"), key, "uses").drop("uses")


def _inner_phrases(phrase: Column) -> Column:
    """All shorter phrases of two words or more inside one."""
    def of_length(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(phrase) - n + 1), lambda at: F.slice(phrase, at, n))

    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(phrase) - 1), of_length))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, the language's words ``n``, and ``score``:
    1000 a n / (l r), rounded down, at the cut where it is lowest.  Phrases have
    2 to ``MAX_WORDS`` words, do not cross punctuation or line ends, and occur
    at least ``least`` times; one that only occurs inside a longer one is left
    out.  NULL texts are empty, and a NULL language counts as ``und``.
    Repeated rows count as often as they come.

    Words are compared by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("language"), text_of(text_col).alias("text"))
    known = staged(word_counts(texts).where(f"word IS NULL OR count >= {least}"), "word-counts")
    words = known.where("word IS NOT NULL")
    sizes = known.where("word IS NULL").select("language", F.col("count").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    counted = staged(phrase_counts(texts, words, total, least), "phrases")

    within = counted.where(F.size("phrase") > 2).select(F.col("count").alias("longer"), F.explode(_inner_phrases(F.col("phrase"))).alias("phrase"))
    alone = counted.join(within.groupBy("phrase").agg(F.max("longer").alias("longer")), "phrase", "left").where(
        "longer IS NULL OR longer < count").drop("longer")
    spelled = staged(alone.select("phrase", "count", F.posexplode("phrase").alias("at", "code")), "phrase-words")
    named = _matched(spelled, words.select("code", "language", "word"), "code").groupBy("phrase", "count", "language").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    sized = _matched(staged(named, "phrase-texts"), sizes, "language")

    length = F.size("phrase")
    cuts = sized.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, length - F.col("k")).alias("right"))
    parts = staged(words.select(F.array("code").alias("part"), "count").unionByName(counted.withColumnRenamed("phrase", "part")), "parts")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = _matched(staged(cuts, "cuts"), parts.toDF(side, name), side)
    exact = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({exact('count')} * n * 1000) div ({exact('l')} * r)")
    lowest = cuts.groupBy("phrase", "language", "text", "count", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("count"), "text")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("language").alias("lang"), F.col("rank").cast("bigint"), F.col("text").alias("phrase"), F.col("count").alias("a"),
        "cut.l", "cut.r", "n", "cut.score")
