"""Collocations against a count of all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterflow.llm import phrases


def _expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, language in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language] += len(words)
            counts[language].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for language, found in counts.items():
        frequent = [p for p, n in found.items() if len(p) > 1 and n >= least]
        inner = {p[i:i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if found[p] >= found[p[i:i + k]]}
        rated = []
        for p in set(frequent) - inner:
            score, k = min((1000 * found[p] * total[language] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(language, rank, text.decode(), -a, left, right, total[language], -score)
                   for rank, (score, a, text, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("task_suffixes", [50, 1_000_000])
def test_phrases_of_random_texts(spark, monkeypatch, task_suffixes):
    monkeypatch.setattr(phrases, "TASK_SUFFIXES", task_suffixes)
    rng = random.Random(3)
    words = ["the", "The", "of", "É", "é", "a\x00b", "x", "y\x1cz", "new", "york", "\t", ".", "!", "\x0b", "10%"]
    rows = [(" ".join(rng.choices(words, weights=[30, *[3] * 14], k=rng.randrange(60))), rng.choice(["en", "de", "", None]))
            for _ in range(150)]
    rows += [("one text in many copies, with a tail", "en")] * 40 + [(None, "en"), ("", None), ("hot " * 3000, "de")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, word string, count int")
    found = phrases.collocations(docs, least=12, top=40).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 12, 40)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_words_are_shuffled_without_their_codes(spark):
    words = ["a", "\u00e9" * 3, "\x00", "four", "of eight", *("x" * n for n in range(9, 80, 7))]
    docs = spark.createDataFrame([(language, word.replace(" ", "_")) for word in words for language in ("", "en", "de")],
                                 "language string, text string")
    counted = phrases.word_counts(docs)
    assert "code" not in re.search(r"Exchange hashpartitioning\((.*?)\)", counted._jdf.queryExecution().executedPlan().toString())[1]
    rows = counted.collect()
    assert [r["code"] for r in rows] == [None if r.word is None else phrases.code(r.language, r.word.encode()) for r in rows]
    assert len(rows) == 3 * len(words) + 3


def test_quicksort_counts_equal_partitions():
    rng = np.random.default_rng(1)
    columns = [rng.integers(1, 4, 2000) for _ in range(3)]
    weights = rng.integers(1, 3, 2000)
    counts = Counter()
    for row, weight in zip(zip(*(c.tolist() for c in columns)), weights.tolist()):
        for k in (2, 3):
            counts[row[:k]] += weight
    assert dict(phrases.frequent_phrases(columns, weights, 100)) == {p: n for p, n in counts.items() if n >= 100}


def test_more_words_than_have_short_numbers(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TASK_SUFFIXES", 20_000)
    rng = random.Random(5)
    words = [f"w{k}" for k in range(phrases.WIDE + 1000)]
    texts = [" ".join(w for word in words[i:i + 1000] for w in (word, *rng.choices(["the", "of", "."], k=rng.randrange(2))))
             for i in range(0, len(words), 1000)]
    rows = [(text, "en") for text in texts for _ in range(2)]
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=2, top=500).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 2, 500)


def test_suffixes_of_common_words_travel_in_a_few_bytes():
    numbers = np.random.default_rng(2).integers(1, phrases.WIDE, 5000)
    numbers[::50] = -1 << 62
    table, place = phrases.suffix_table(numbers)
    narrow, wide = phrases.packed(table)
    assert (phrases.unpacked(narrow, wide) == table).all() and (np.diff(place) >= 0).all()
    # five words and a count took 48
    assert len(narrow) + len(wide) < 14 * len(place)
