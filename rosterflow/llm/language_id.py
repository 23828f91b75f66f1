"""Language identification with character models of words, smoothed by interpolated Kneser-Ney.

The models of all languages share one sorted array of n-gram hashes per
order, each with a row of probabilities, one per language.  A text gets the
language under which its words have the lowest cross-entropy per character.
It is rejected if that language explains it more like held-out texts of other
languages than like its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterflow.llm import pretokens
from rosterflow.llm.staging import staged, text_of

ORDER = 5
UNKNOWN = "und"
# About so many training documents are drawn from each language; all, if it has fewer.
SAMPLE_PER_LANGUAGE = 500
# The model learns from so many words of each language, the most frequent ones of its sample.
WORDS_PER_LANGUAGE = 50_000
# Share of a language's held-out texts that sets what short texts may add; the rest may be mislabelled or odd.
USUAL_SHARE = 0.99
# Words scored at a time.
SCORED_WORDS = 20_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_find_words = regex.compile(r"\p{L}+").findall


@dataclass
class LanguageModel:
    """Sorted n-gram and context hashes by order, with log-probabilities and back-off weights by language."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0
    # by language: highest cross-entropy accepted, and what short texts may add, times the root of their length
    limits: np.ndarray | None = None
    slack: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], words: list[str], counts: np.ndarray) -> LanguageModel:
        """Model from distinct words and their counts (one column per language)."""
        model = cls(languages)
        hashes, inside, owner = _hashed(words)
        places = np.flatnonzero(inside)
        firsts, gram_of = [], []
        for n in range(ORDER):
            _, first, gram = np.unique(hashes[n][places], return_index=True, return_inverse=True)
            firsts.append(first)
            gram_of.append(gram)
        # counts by order: occurrences at the top, distinct left neighbours below it
        tallies = [_summed(gram_of[-1], counts[owner], len(firsts[-1]))]
        for n in range(ORDER - 1, 0, -1):
            tallies.insert(0, _summed(gram_of[n - 1][firsts[n]], (tallies[0] > 0).astype(float), len(firsts[n - 1])))
        model.unseen = -float(np.log(len(firsts[0]) + 1))
        shorter = np.full((len(firsts[0]), len(languages)), np.exp(model.unseen))
        for n, (tally, first) in enumerate(zip(tallies, firsts)):
            before = hashes[n - 1][places[first] - 1] if n else np.zeros(len(first), np.uint64)
            contexts, context_of = np.unique(before, return_inverse=True)
            ones, twos = (tally == 1).sum(0), (tally == 2).sum(0)
            discount = np.clip(ones / np.maximum(ones + 2 * twos, 1), 0.1, 0.9)
            total = _summed(context_of, tally, len(contexts))
            kinds = _summed(context_of, (tally > 0).astype(float), len(contexts))
            backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if n:
                shorter = probability[gram_of[n - 1][first]]
            probability = np.maximum(tally - discount, 0) / np.maximum(total, 1)[context_of] + backoff[context_of] * shorter
            model.grams.append(hashes[n][places[first]])
            model.scores.append(np.log(probability))
            model.contexts.append(contexts)
            model.backoffs.append(np.log(backoff))
        return model

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word by language."""
        if not self.languages:
            return np.zeros((len(words), 0))
        hashes, inside, owner = _hashed(words)
        result = np.zeros((len(hashes[0]), len(self.languages)))
        open_ = np.flatnonzero(inside)
        for n in range(ORDER - 1, -1, -1):
            known, at = _found(self.grams[n], hashes[n][open_])
            result[open_[known]] += self.scores[n][at[known]]
            open_ = open_[~known]
            if n:
                known, at = _found(self.contexts[n], hashes[n - 1][open_ - 1])
                result[open_[known]] += self.backoffs[n][at[known]]
        result[open_] += self.unseen + self.backoffs[0][0]
        return _summed(owner, result[inside], len(words))


def _hashed(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash of the n-gram that ends at each character, by order; which are no padding; and their words."""
    pad = "\n" * (ORDER - 1)
    codes = np.frombuffer((pad + pad.join(w + "\r" for w in words)).encode("utf-32-le"), np.uint32).astype(np.uint64)
    inside = codes != ord("\n")
    owner = np.repeat(np.arange(len(words)), np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
    hashes = [codes * _MULTIPLIER]
    for n in range(1, ORDER):
        longer = np.zeros_like(codes)
        longer[1:] = hashes[-1][:-1]
        mixed = (longer ^ (longer >> np.uint64(29))) * _MULTIPLIER
        hashes.append(mixed + (codes + np.uint64(n)) * np.uint64(0xBF58476D1CE4E5B9))
    return hashes, inside, owner


def _summed(group: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` by group."""
    return np.stack([np.bincount(group, values[:, k], n) for k in range(values.shape[1])], axis=1)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


class _Words:
    """Splits texts into lower-case words of letters."""

    def pieces(self, text: str) -> Iterator[tuple[None, list[str]]]:
        for part in pretokens.slices(text.lower()):
            yield None, _find_words(part)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score``, ``rejected``, ``entropies`` and ``chars`` for a text column without NULLs.

    ``entropies`` has the cross-entropy under each language.  ``score`` is the posterior probability of the language among those of the
    model.  A text without letters gives ``und`` with score 0, rejected.
    """
    # plain arrays, which workers can read without this package
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.pandas_udf("language string, score double, rejected boolean, entropies array<double>, chars bigint")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        table = np.empty((0, len(model.languages)))

        def add(words: list[str]) -> range:
            nonlocal table
            rows = range(len(memo), len(memo) + len(words))
            if rows.stop > len(table):
                table = np.concatenate([table[:rows.start], np.empty((rows.stop, len(model.languages)))])
            for at in range(0, len(words), SCORED_WORDS):
                part = words[at:at + SCORED_WORDS]
                table[rows.start + at:rows.start + at + len(part)] = model.score(part)
            return rows

        memo = pretokens.WordMemo(add)
        for texts in batches:
            total, chars = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
            for row, _, words in pretokens.known_pieces(texts, _Words(), memo):
                total[row] += table[np.fromiter(map(memo.__getitem__, words), np.int64, len(words))].sum(0)
                chars[row] += len(words) + sum(map(len, words))
            yield _verdicts(model, total, chars)

    return identify(text)


def _verdicts(model: LanguageModel, total: np.ndarray, chars: np.ndarray) -> pd.DataFrame:
    """Best language of each text from its log-probabilities."""
    if not model.languages:
        total = np.zeros((len(chars), 1))
    known = (chars > 0) & bool(model.languages)
    best = total.argmax(1)
    entropies = -total / np.maximum(chars, 1)[:, None]
    rejected = chars == 0
    if model.limits is not None:
        rejected |= entropies.min(1) > model.limits[best] + model.slack[best] / np.sqrt(np.maximum(chars, 1))
    names = np.array([*model.languages, UNKNOWN], object)
    return pd.DataFrame({
        "language": names[np.where(known, best, len(model.languages))],
        "score": np.where(known, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0.0),
        "rejected": rejected, "entropies": list(entropies), "chars": chars})


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Model of the languages in ``labelled``; rows without text or label are left out.

    About ``per_language`` documents of each language are used, whole texts,
    chosen by a hash of the id.  Every fourth one is held out to calibrate
    the rejection.  The counts of each language's ``WORDS_PER_LANGUAGE`` most
    frequent words are the only data that reaches Spark's driver.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.hash("id"), "id"))
    sample = staged(rows.where(draw < share[F.col("lang")] * 1_000_000).withColumn("held_out", place % 4 == 0), "language-sample")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")) <= WORDS_PER_LANGUAGE
    counts = (sample.where(~F.col("held_out")).select("lang", words).groupBy("lang", "word").count()
              .withColumn("frequent", frequent).where("frequent").drop("frequent").toPandas())
    if counts.empty:
        return LanguageModel([])
    table = counts.pivot(index="word", columns="lang", values="count").fillna(0)
    model = LanguageModel.fit([str(c) for c in table.columns], table.index.tolist(), table.to_numpy(float))
    found = (sample.where("held_out").select("lang", language_of(F.col("text"), model).alias("found"))
             .where(F.col("found.chars") > 0)
             .select("lang", "found.entropies", "found.chars").toPandas())
    return calibrated(model, found)


def calibrated(model: LanguageModel, held_out: pd.DataFrame) -> LanguageModel:
    """The model with limits halfway between held-out texts of a language and those of the others.

    ``held_out`` has ``lang``, ``entropies`` and ``chars``.  A language
    without texts on both sides has no limit.
    """
    model.limits, model.slack = np.full(len(model.languages), np.inf), np.zeros(len(model.languages))
    for k, language in enumerate(model.languages):
        own = held_out["lang"].to_numpy() == language
        if own.any() and not own.all():
            entropies = np.stack(held_out["entropies"])[:, k]
            usual = np.median(entropies[own])
            model.limits[k] = (usual + np.median(entropies[~own])) / 2
            excess = (entropies[own] - usual) * np.sqrt(held_out["chars"].to_numpy()[own])
            # the lower of two neighbours, so that the largest never counts, however few there are
            model.slack[k] = max(0.0, np.quantile(excess, USUAL_SHARE, method="lower"))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language of every document: the id column, ``language``, ``score`` and ``rejected``; one narrow pass.

    NULL counts as the empty text.  Repeated rows stay.
    """
    return (docs.select(F.col(id_col), language_of(text_of(text_col), model).alias("found"))
            .select(id_col, "found.language", "found.score", "found.rejected"))
