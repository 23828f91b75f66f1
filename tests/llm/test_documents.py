"""Duplicates, quality rules and languages of small document tables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from rosterflow.llm import digest_index, host_quality, language_id, near_duplicates
from rosterflow.llm.components import connected_components

# columns that clash with the operators' own
SCHEMA = "doc_id bigint, text string, source string, lang string, kept string, size string, label string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, *["x"] * (7 - len(r))) for r in rows], SCHEMA)


def _words(seed, n=60):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


def test_exact_duplicates_across_batches(spark, scratch):
    index = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=2)
    first = _docs(spark, [(1, "a"), (5, "a"), (2, None), (3, ""), (4, "b"), (4, "b"), (None, "c")])
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in digest_index.exact_duplicates(first, index).collect()}
    assert rows == {(1, 5, 2, False), (5, 5, 2, True), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True),
                    (4, 4, 2, False), (None, None, 1, True)}
    later = digest_index.exact_duplicates(_docs(spark, [(9, "a"), (10, "new")]), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(9, 5, False), (10, 10, True)}
    assert index.entries().count() == 5


def test_a_reopened_index_knows_its_buckets(spark, scratch):
    docs = _docs(spark, [(i, f"text {i}") for i in range(40)])
    with digest_index.DigestIndex(spark, f"{scratch}/index", buckets=4) as index:
        digest_index.exact_duplicates(docs, index)
    again = docs.withColumn("doc_id", docs.doc_id + 100)
    with digest_index.DigestIndex(spark, f"{scratch}/index", buckets=3) as index:
        found = digest_index.exact_duplicates(again, index)
        assert index.entries().count() == 40
    assert [r for r in found.collect() if r.kept or r.keep_id != r.doc_id - 100] == []
    assert not [t for t in spark.catalog.listTables() if t.name == index.table]


def test_distinct_documents_keep_one_row_with_all_columns(spark, scratch):
    docs = _docs(spark, [(1, "a"), (5, "a"), (4, "b"), (4, "b")])
    out = digest_index.distinct_documents(docs, digest_index.DigestIndex(spark, f"{scratch}/index", buckets=2))
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [4, 5]


def test_near_duplicates_form_classes_by_links(spark):
    base = _words(1)
    chain = [base, [*base[:-4], *_words(2, 4)], [*_words(3, 4), *base[4:-4], *_words(2, 4)]]
    rows = [(i, " ".join(w)) for i, w in enumerate(chain)]
    rows += [(10, " ".join(base)), (11, " ".join(_words(4))), (12, None), (13, ""), (14, "!!!"), (15, "???"), (16, "two words")]
    found = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates.near_duplicate_classes(_docs(spark, rows)).collect()}
    assert {i: c for i, (c, _) in found.items()} == {0: 0, 1: 0, 2: 0, 10: 0, 11: 11, 12: 12, 13: 12, 14: 14, 15: 15, 16: 16}
    assert [i for i, (_, kept) in found.items() if not kept and i not in (1, 2, 10, 13)] == []


def _similarity(a, b):
    a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a, b))
    return len(a & b) / len(a | b)


def _classes(texts):
    """Smallest place in the class of each text, by comparing all pairs."""
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(texts))]


def test_near_duplicates_find_the_classes_of_all_pairs(spark):
    """A dense group of varied copies, many of them too far apart for a link of their own, and pairs around the threshold."""
    rng = random.Random(8)
    base = _words(0, 150)
    texts = []
    for i in range(250):
        text = list(base)
        for _ in range(rng.randrange(7)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10 ** 6)}"
        texts.append(text)
    for i in range(60):
        text = _words(1000 + i, 100)
        at = rng.randrange(80)
        texts += [text, text[:at] + _words(2000 + i, rng.randrange(1, 12)) + text[at + 5:]]
    expected = _classes(texts)
    rows = near_duplicates.near_duplicate_classes(_docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    found = {r.doc_id: r.class_id for r in rows}
    linked = [i for i, c in enumerate(expected) if expected.count(c) > 1]
    assert sum(found[i] == expected[i] for i in linked) >= 0.9 * len(linked)
    # nothing is linked that no chain of similar pairs joins
    assert all(expected[found[i]] == expected[i] for i in found)


def test_near_duplicates_despite_a_line_that_one_repeats(spark):
    rows = []
    for i in range(10):
        base, line = _words(100 + i, 204), _words(200 + i, 10)
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(base + line * 50))]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_docs(spark, rows)).collect()}
    assert found == {i: i - i % 2 for i in range(20)}


def _crowd(seed, near, pairs):
    """Varied copies of one text, and pairs of them that are close to each other but not to the text they were made from."""
    rng = random.Random(seed)
    base = _words(0, 150)

    def varied(text, changes):
        text = list(text)
        for _ in range(changes):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10 ** 6)}"
        return text

    texts = [base] + [varied(base, rng.randrange(1, 4)) for _ in range(near)]
    for _ in range(pairs):
        far = varied(base, rng.randrange(4, 7))
        texts += [far, varied(far, rng.randrange(1, 4))]
    return texts


def test_near_duplicates_miss_no_link_in_a_crowded_bucket(spark):
    texts = _crowd(5, 300, 80)
    rows = near_duplicates.near_duplicate_classes(_docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(_classes(texts)))


def test_the_pipeline_keeps_one_document_of_each_class(spark):
    texts = _crowd(6, 300, 80)
    docs = _docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    assert {r.doc_id for r in corpus_pipeline.no_near_duplicates(spark, docs, "").collect()} == set(_classes(texts))


def test_only_texts_outside_the_largest_class_lead(spark):
    # the circle of text 1000, with a class of 100 texts and two texts that are in none
    rows = [(1000, i, 0 if i < 100 else i, 1000, 0) for i in range(102)]
    members = near_duplicates._of_several_classes(near_duplicates.staged(spark.createDataFrame(
        rows, "leader bigint, text_id bigint, label bigint, leader_label bigint, alone bigint"), "members"))
    # all differ from the leader in the same way
    sets = spark.createDataFrame([(1000, list(range(100)))] + [(i, list(range(30, 130))) for i in range(102)],
                                 "id bigint, shingles array<int>")
    differences = near_duplicates._differences(members, sets, 0.8)
    assert sorted(r.text_id for r in differences.where("outside").collect()) == [100, 101]
    pairs = [(r.a, r.b) for r in near_duplicates._pairs(differences).collect()]
    assert sorted(pairs) == [(a, b) for a in range(101) for b in (100, 101) if a < b]


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(200, dtype=np.uint64) * np.uint64(7919) + np.uint64(1)
    owner = np.repeat([0, 1], [150, 150])
    both = np.concatenate([elements[:150], elements[50:]])
    weights = np.where(np.isin(both, elements[50:100]), 3.0, 1.0)
    signed = near_duplicates.signatures(owner, both, weights, 2, 4000)
    # of 300 in total weight, 50 elements of weight 3 and 50 of weight 1 are shared
    assert abs((signed[0] == signed[1]).mean() - 200 / 300) < 0.04


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, 2)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_host_with_mostly_failing_documents_is_rejected(spark):
    good = " ".join(_words(5))
    rows = [(i, good, "good") for i in range(40)] + [(100 + i, "too short", "bad") for i in range(39)]
    rows += [(200, good, "bad"), (201, None, None), (202, " ".join(["same eight words again and again it goes"] * 9), "good")]
    found = {r.doc_id: r for r in host_quality.judge(_docs(spark, rows)).collect()}
    assert found[0].kept and not found[0].base_failed
    assert not found[200].kept and not found[200].base_failed
    assert found[201].n_words == 0 and found[201].base_failed
    assert found[202].n_repeat_words == found[202].n_words == 72 and found[202].base_failed


def test_languages(spark):
    # made-up languages with letters of their own
    def text(letters, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(80))

    rows = [(i, text("abcde" if i % 2 else "aouvw", i), "s", "x1" if i % 2 else "x2") for i in range(120)]
    model = language_id.train(_docs(spark, rows))
    new = [(0, text("abcde", 999)), (1, text("aouvw", 998)), (2, None), (3, "123 !"), (4, text("qzjkxy", 5))]
    found = {r.doc_id: r for r in language_id.identify_languages(_docs(spark, new), model).collect()}
    assert [found[i].language for i in range(4)] == ["x1", "x2", "und", "und"]
    assert [found[i].rejected for i in range(5)] == [False, False, True, True, True]
    empty = language_id.train(_docs(spark, []))
    assert language_id.identify_languages(_docs(spark, new), empty).first().language == "und"


def test_one_mislabelled_text_or_rare_language_does_not_stop_rejection():
    # made-up entropies under x1, x2 and x3; one long text is labelled x1 but reads like x2, and x3 has no text
    held_out = [("x1", [2.0 + i % 5 / 100, 4.0, 4.0], 400) for i in range(40)] + [("x2", [4.0, 2.0, 4.0], 400)] * 40
    held_out.append(("x1", [4.0, 2.0, 4.0], 100_000))
    model = language_id.calibrated(language_id.LanguageModel(["x1", "x2", "x3"]),
                                   pd.DataFrame(held_out, columns=["lang", "entropies", "chars"]))
    entropies = np.array([[2.1, 4.0, 4.0], [3.8, 4.0, 4.0], [4.0, 3.8, 4.0], [4.0, 4.0, 3.8]])
    verdicts = language_id._verdicts(model, -entropies * 400, np.full(4, 400))
    assert verdicts["rejected"].tolist() == [False, True, True, False]


def test_empty_tables(spark, scratch):
    none = _docs(spark, [])
    assert digest_index.exact_duplicates(none, digest_index.DigestIndex(spark, f"{scratch}/i", buckets=2)).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert host_quality.judge(none).count() == 0
