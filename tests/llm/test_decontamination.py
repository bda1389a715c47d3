"""Benchmark search against scoring every item, and planted items found whole."""

import random

import numpy as np

from loglens.llm import decontamination as dc


def sentence(rng, words, n):
    return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))


def vocabulary(rng):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]


def test_search_equals_scoring_every_item():
    rng = random.Random(1)
    words = vocabulary(rng)
    index = dc.BenchmarkIndex.of([(i, sentence(rng, words, rng.randint(3, 90)), None) for i in range(150)])
    for threshold in (0.1, 0.3, 0.6):
        for _ in range(60):
            query = np.unique(np.searchsorted(index.words, dc._known_words(sentence(rng, words, 60)))).clip(max=len(index.words) - 1)
            query = np.unique(query).tolist()
            scores = np.zeros(len(index.unit_item))
            for w in query:
                np.add.at(scores, index.postings[w][0], index.postings[w][1])
            found = index.search(query, threshold)
            assert sorted(u for u, _ in found) == np.flatnonzero(scores >= threshold).tolist()
            assert np.allclose([s for _, s in found], scores[[u for u, _ in found]])


def test_no_unit_is_left_with_common_words_only():
    rng = random.Random(3)
    words = vocabulary(rng)
    # Every item has one word more than a unit holds, and ends in the same common word.
    index = dc.BenchmarkIndex.of([(i, " ".join([*rng.sample(words, dc.UNIT_WORDS), "the"]), None) for i in range(100)])
    assert index.rest.max() < 0.6
    assert not index.promising(np.searchsorted(index.words, dc._known_words("the")), np.zeros(1, np.int64), 1, 0.6).any()


def test_planted_items(spark):
    rng = random.Random(2)
    words = vocabulary(rng)
    items = [(i, sentence(rng, words, rng.randint(12, 150))) for i in range(30)] + [(30, None), (31, ""), (3, "")]
    rows, planted = [(1000, None, 1), (1001, "", 1), (None, "a b", 1)], set()
    for d in range(120):
        text = sentence(rng, words, rng.randint(0, 400)).split()
        if d % 5 == 0:
            item, at = d // 5, rng.randint(0, len(text))
            text[at:at] = items[item][1].upper().split()
            planted.add((d, item))
        rows.append((d, " ".join(text), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 4000):
        found = dc.benchmark_matches(docs, benchmark, index_bytes=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted
    left = dc.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted(d or -1 for d, _, _ in rows if d not in {d for d, _ in planted})


def test_half_an_item_is_no_leak_and_answers_count(spark):
    question, answer = "who found the old silver lamp below the northern harbour wall", "a young diver named orla found it"
    benchmark = spark.createDataFrame([(1, question, answer)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, question), (2, answer), (3, f"{question}? {answer}!")], "doc_id long, text string")
    assert [r.doc_id for r in dc.benchmark_matches(docs, benchmark).collect()] == [3]


def test_short_and_numeric_items(spark):
    # Questions and answers made up for the test.
    items = [(1, "Which town lies at the mouth of the river Velm?", "Ostrava"), (2, "17 + 25 = ?", "42"),
             (3, "Name the largest moon of planet Ankor", None), (4, "1729 4104", None), (5, "Who wrote it?", "Lena Marsh"), (6, "?!", None)]
    copies = {i: f"{question} {answer or ''}" for i, question, answer in items}
    rows = [(i, f"Some notes come first. {text} And more of them follow.") for i, text in copies.items()]
    rows += [(10 + i, text) for i, text in copies.items()]
    rows += [(21, items[0][1]), (22, "17 + 25 = 43"), (23, "the largest moon"), (24, "4104 1730"), (25, "Lena Marsh")]
    found = dc.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d + i, i) for i in range(1, 6) for d in (0, 10)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_matches(docs, none).count() == 0
    assert dc.without_benchmark(docs, none).count() == 1
    assert dc.without_benchmark(docs.limit(0), none).count() == 0
