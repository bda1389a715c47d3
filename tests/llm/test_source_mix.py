"""Water-filling against a direct version, and mixes that meet their targets."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from loglens.llm import source_mix as sm

WEIGHTS = (3, 1, 2)


def direct_targets(sizes):
    """Fill exactly, one full source at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, free, out = Fraction(3, 2) * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        least = min(free, key=lambda s: Fraction(2 * sizes[s], weight[s]))
        if weight[least] * level < 2 * sizes[least]:
            return out | {s: weight[s] * level for s in free}
        out[least] = Fraction(2 * sizes[least])
        left -= out[least]
        free.remove(least)
    return out


def corpus(seed, n=400):
    rng = random.Random(seed)
    names = ["a", "B", "ä", "￿", "\U0001f600", "", None, "zz", "one"]
    rows = []
    for i in range(n):
        source = "one" if i == 0 else "a" if rng.random() < .4 else rng.choice(names[1:-1])
        text = rng.choice([None, "", " \t\n", "x\x0by z", "w " * rng.randint(1, 60), "long " * 3000 if i % 97 == 0 else "é"])
        rows.append((i, text, source, "mine", i * 2))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_targets(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name string, taken long")
    rows_in = docs.withColumn("size", sm.count_words("text"))
    found = sm.mix_sources(rows_in).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    size, taken, target = Counter(), Counter(), {}
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    for r in found:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size and r.name == "mine"
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in found)
    for s, goal in direct_targets(size).items():
        assert target[s] == pytest.approx(float(goal))
        assert abs(taken[s] - target[s]) <= 0.5001
    again = {r.doc_id: r.taken for r in sm.mix_sources(rows_in.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    other = {r.doc_id: r.taken for r in sm.mix_sources(rows_in, seed=5).collect()}
    assert other != again


def test_mixed_texts_have_the_words_taken(spark):
    docs = spark.createDataFrame(corpus(3, 150), "doc_id long, text string, source string, name string, n long")
    mixed = sm.mix_sources(docs.withColumn("size", sm.count_words("text")))
    taken = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    words = defaultdict(int)
    for r in sm.repeat_texts(mixed).collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == taken


def test_odd_tables(spark):
    schema = "doc_id long, source string, size long"
    assert sm.mix_sources(spark.createDataFrame([], schema)).count() == 0
    empty = sm.mix_sources(spark.createDataFrame([(1, None, None), (None, "a", 0)], schema)).collect()
    assert [(r.target, r.taken) for r in empty] == [(0.0, 0)] * 2
    same = sm.mix_sources(spark.createDataFrame([(7, "a", 10)] * 20, schema)).collect()
    assert sum(r.taken for r in same) == 300 and {r.target for r in same} == {300.0}
    full = sm.mix_sources(spark.createDataFrame([(1, "a", 10), (2, "b", 5)], schema), share=9.0).collect()
    assert sorted(r.taken for r in full) == [10, 20]
