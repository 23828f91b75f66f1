"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Equal texts are reduced to one first.  Every distinct text gets a signature
whose entries agree between two texts with the probability Jaccard similarity
of their weighted shingles, and one in which all shingles weigh the same.
Texts that agree on a whole band meet in a bucket, where one leader is
compared with the others.  Texts that this leaves in different classes are
joined on what sets them apart from their leader: two texts as similar as the
threshold asks for must have rare shingles of it in common.  So no pair that
meets in a bucket is missed, yet varied copies of one text are not all
compared with each other.
Only pairs whose exact similarity reaches the threshold are linked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.staging import attach_groups, bucketed, staged, text_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of the bands with a probability of 1 in 14,000.
BANDS, BAND_ROWS = 24, 5
# Shared shingles by which a pair may miss the threshold, for products that are not exact.
ROUNDING = 1e-6
HASH_BITS = 44
MOST_KNOWN_WORDS = 100_000
# Characters of text whose shingles are made at a time.
PORTION_CHARS = 500_000

_find_words = re.compile(r"\w+").findall
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hash of each word, the same in every process."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(texts: pd.Series, known: _WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of up to a million texts: text's place, 44-bit hash and occurrences, sorted by both.

    Words are runs of letters, digits and underscores in lower case.  A text
    of fewer words than a shingle is one shingle; one without words has none.
    """
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = _find_words(text.lower())
        sizes[i] = len(words)
        hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    if len(known) > MOST_KNOWN_WORDS:
        known.clear()
    words = np.concatenate([*hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    n = len(words) - SHINGLE_WORDS
    owner = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    combined = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        combined = (combined + np.where(left > k, words[k:k + n], np.uint64(0))) * _MULTIPLIER
    whole = (left >= SHINGLE_WORDS) | (left == np.repeat(sizes, sizes))
    keys = np.sort((owner[whole].astype(np.uint64) << np.uint64(HASH_BITS))
                   | (_mixed(combined[whole]) >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64(2 ** HASH_BITS - 1), counts


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` sets, from elements sorted by owner.

    Every element arrives again and again, as a Poisson process whose rate is
    its weight, each time at a random register; a register keeps the element
    that came first.  An element stops once it is later than all registers
    of its set are.
    """
    earliest = np.full(n * size, np.inf)
    holder = np.zeros(n * size, np.uint64)
    time, state = np.zeros(len(elements)), elements.copy()
    active = np.arange(len(elements))
    while len(active):
        state = _mixed(state + _MULTIPLIER)
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53
        time = time - np.log(uniform) / weights[active]
        register = owner[active] * size + (_mixed(state) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        holder[register[won]] = elements[active[won]]
        latest = earliest.reshape(n, size).max(1)
        on = time < latest[owner[active]]
        active, time, state = active[on], time[on], state[on]
    return holder.reshape(n, size)


def _portions(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in portions of about ``PORTION_CHARS`` characters."""
    portion = texts.str.len().cumsum() // PORTION_CHARS
    for _, part in texts.groupby(portion.to_numpy(), sort=False):
        yield part


def _banded(signed: np.ndarray) -> np.ndarray:
    """Bucket keys of sets, one column per band of their signatures."""
    combined = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    for row in range(BAND_ROWS):
        combined = _mixed(combined * _MULTIPLIER + signed[:, row::BAND_ROWS])
    return combined.view(np.int64)


def signed_text(text: Column) -> Column:
    """Struct of ``bands`` and ``shingles`` for a text column without NULLs; both empty for texts without words.

    ``bands`` are the distinct bucket keys.  There is one key per band for shingles that weigh as much as they occur
    often, and one for shingles of equal weight: links go by distinct
    shingles, so a line that one text repeats must not keep a pair apart.
    Both are the same for a text that repeats no shingle.  ``shingles`` are
    the distinct shingles as 32-bit hashes.
    """
    size = BANDS * BAND_ROWS

    @F.pandas_udf("bands array<bigint>, shingles array<int>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for texts in (part for batch in batches for part in _portions(batch)):
            owner, elements, counts = shingles(texts, known)
            weighted = signatures(owner, elements, counts, len(texts), size)
            repeating = np.unique(owner[counts > 1])
            theirs = np.isin(owner, repeating)
            equal = weighted.copy()
            equal[repeating] = signatures(np.searchsorted(repeating, owner[theirs]), elements[theirs],
                                          np.ones(theirs.sum()), len(repeating), size)
            sizes = np.bincount(owner, minlength=len(texts))
            keys = np.hstack([_banded(weighted), _banded(equal)])
            yield pd.DataFrame({
                "bands": [np.unique(k) if n else [] for n, k in zip(sizes, keys)],
                "shingles": np.split(elements.astype(np.uint32).view(np.int32), np.cumsum(sizes)[:-1])})

    return sign(text)


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Class of every document: the id column, ``class_id`` (smallest id in it) and ``kept``.

    Two texts are linked if they are equal or share ``threshold`` of their
    distinct shingles (Jaccard); classes are the connected components.  The
    document with the smallest id stays.  NULL counts as the empty text.
    Texts without words are only equal or different.  Rows that repeat an id
    are in one class.  Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text")).where("id IS NOT NULL")
    signed = staged(docs.select("id", F.sha2("text", 256).alias("digest"), signed_text(F.col("text")).alias("signed"))
                    .select("id", "digest", "signed.*"), "signatures")
    copies = staged(signed.groupBy("digest").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"),
                                                 F.any_value("bands").alias("bands")), "texts")
    classes = text_classes(signed, copies.select("text_id", "bands"), threshold)
    by_text = staged(copies.drop("bands").join(classes, "text_id", "left").select(
        "digest", "copies", F.coalesce("label", "text_id").alias("class_id")), "class-of-text")
    return attach_groups(signed.select("id", "digest"), by_text, "digest", "copies").select(
        F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def text_classes(signed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Class ``label`` of each distinct text ``text_id`` that is linked to another.

    ``signed`` has ``id`` and ``shingles``.  Every bucket has a
    leader, which is compared with all of its texts; the texts that a leader
    meets are its circle.  Texts of one circle that this leaves in different
    classes are compared where what sets them apart from the leader allows a
    link.  So no pair of a bucket is left out, and most are never made.
    """
    circles = staged(_circles(_weighted(staged(texts.select("text_id", F.explode("bands").alias("bucket")), "members"))), "circles")
    sets = bucketed(_shingle_sets(signed, circles), "id", "shingles")
    pairs = circles.select(F.least("leader", "text_id").alias("a"), F.greatest("leader", "text_id").alias("b")).distinct()
    labels = _labelled(verified(pairs, sets, threshold))
    named = labels.toDF("leader", "leader_label")
    members = staged(circles.join(labels, "text_id", "left").join(named, "leader", "left").select(
        "leader", "text_id", F.coalesce("label", "text_id").alias("label"),
        F.coalesce("leader_label", "leader").alias("leader_label")), "members")
    members = staged(_of_several_classes(members), "members")
    members = staged(_of_several_classes(staged(_within_reach(members, sets, threshold), "members")), "members")
    if members.isEmpty():
        return labels
    differences = staged(_differences(members, sets, threshold), "differences")
    links = staged(verified(staged(_pairs(differences), "pairs"), sets, threshold), "links")
    # the classes so far stand for the earlier links
    return labels if links.isEmpty() else _labelled(links.unionByName(labels.toDF("a", "b")))


def _labelled(links: DataFrame) -> DataFrame:
    return staged(connected_components(links).toDF("text_id", "label"), "labels")


def _weighted(members: DataFrame) -> DataFrame:
    """Members of buckets with several texts; ``weight`` is how often a text meets others in all of its buckets.

    The text that varied copies were made from meets most of them.
    """
    sizes = staged(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    met = staged(attach_groups(members, sizes, "bucket", "size"), "members")
    return staged(met.join(met.groupBy("text_id").agg(F.sum("size").alias("weight")), "text_id"), "members")


def _circles(members: DataFrame) -> DataFrame:
    """Each ``leader``, the text of greatest weight in a bucket, with every other text ``text_id`` that it meets."""
    leaders = staged(members.groupBy("bucket", "size").agg(F.max(F.struct("weight", "text_id"))["text_id"].alias("leader")), "leaders")
    return (attach_groups(members.drop("size"), leaders, "bucket", "size").where("leader <> text_id")
            .select("leader", "text_id").distinct())


def _shingle_sets(signed: DataFrame, circles: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the texts in ``circles``."""
    met = circles.select(F.explode(F.array("leader", "text_id")).alias("id")).distinct()
    # by merging at every size, so that what is shuffled grows with the input
    return signed.select("id", "shingles").join(met.hint("merge"), "id", "left_semi")


def _of_several_classes(members: DataFrame) -> DataFrame:
    """Members of circles with more than one class, with the circle's ``size`` and the label of its ``largest`` class."""
    classes = members.groupBy("leader", "label").agg(F.count("*").alias("texts"))
    several = staged(classes.groupBy("leader").agg(
        F.sum("texts").alias("size"), F.max(F.struct("texts", "label"))["label"].alias("largest"),
        F.count("*").alias("classes")).where("classes > 1").drop("classes"), "circle-sizes")
    return attach_groups(members.drop("size", "largest"), several, "leader", "size")


def _within_reach(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Members that share enough shingles with all others together to reach the threshold with one.

    ``alone`` counts a text's shingles that no other member and no leader has.
    """
    met = members.select(F.explode(F.array("leader", "text_id")).alias("id")).distinct()
    own = sets.join(met, "id", "left_semi")
    alone = (own.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("id").alias("text_id"), F.count("*").alias("texts")).where("texts = 1")
             .groupBy("text_id").agg(F.count("*").alias("alone")))
    reach = (own.select(F.col("id").alias("text_id"), F.size("shingles").alias("n")).join(alone, "text_id", "left")
             .select("text_id", "n", F.coalesce("alone", F.lit(0)).alias("alone"))
             .where(F.col("n") - F.col("alone") >= threshold * F.col("n") - ROUNDING))
    return members.join(reach.drop("n"), "text_id")


def _differences(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Members that may be linked to another one, with the shingles that only they or only their leader have as ``apart``.

    Texts differ from each other just where these differ.  With J as the
    threshold and r = (1 - J) / (1 + J), texts of n and m shingles are linked
    if at most r * (n + m) shingles are in one of them only.  So what sets a
    linked pair apart from the leader overlaps by half of the sum of both
    texts' ``excess``, the size of ``apart`` less r * n.  ``overlap`` is the
    least that this can be for a text: of two texts in different classes, at
    least one is not linked to the leader.
    """
    r = (1 - threshold) / (1 + threshold)
    both = members.join(sets.toDF("text_id", "own"), "text_id").join(sets.toDF("leader", "led"), "leader").withColumn(
        "apart", F.concat(F.array_except("own", "led"), F.array_except("led", "own")))
    excess = F.size("apart") - r * F.size("own")
    # the other text's excess is above r * m for a leader of m shingles if that text is not linked to it, else it is at least -r * m
    with_linked = (excess - r * F.size("led")) / 2 - ROUNDING
    with_unlinked = (excess + r * F.size("led")) / 2 + ROUNDING / 10
    overlap = F.ceil(F.when(F.col("label") == F.col("leader_label"), with_unlinked).otherwise(with_linked))
    return (both.select("leader", "text_id", "label", (F.col("label") != F.col("largest")).alias("outside"), "alone", "apart",
                        excess.alias("excess"), F.greatest(F.lit(1), overlap).cast("int").alias("overlap"))
            .where(F.size("apart") - F.col("alone") >= F.col("overlap")))


def _pairs(differences: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of texts of one circle and different classes that may reach the threshold.

    What sets the texts apart from their leader is sorted from the rarest
    shingle on.  A linked pair has one in common before what is left is too
    short for the overlap that it needs.
    """
    single = staged(differences.select("leader", "text_id", F.explode("apart").alias("shingle")).select(
        "leader", "text_id", F.xxhash64("leader", "shingle").alias("shingle")), "apart")
    shared = staged(single.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shared")
    ranked = (attach_groups(single, shared, "shingle", "texts").groupBy("leader", "text_id")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"].alias("shared")))
    common = F.size("shared")
    places = staged(differences.drop("apart").join(ranked, ["leader", "text_id"]).where(common >= F.col("overlap")).select(
        "text_id", "label", "outside", "excess", common.alias("common"),
        F.posexplode(F.slice("shared", F.lit(1), common - F.col("overlap") + 1)).alias("place", "shingle"))
        .withColumn("left", F.col("common") - F.col("place")), "places")
    one, other = places.where("outside").alias("one"), places.alias("other")
    may_link = ((F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.label") != F.col("other.label"))
                & (F.least("one.left", "other.left") >= (F.col("one.excess") + F.col("other.excess")) / 2 - ROUNDING))
    return one.join(other, may_link).select(F.least("one.text_id", "other.text_id").alias("a"),
                                            F.greatest("one.text_id", "other.text_id").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    both = (pairs.join(sets.toDF("a", "first"), "a").join(sets.toDF("b", "second"), "b")
            .withColumn("common", F.size(F.array_intersect("first", "second"))))
    union = F.size("first") + F.size("second") - F.col("common")
    return both.where(F.col("common") >= threshold * union - ROUNDING).select("a", "b")
