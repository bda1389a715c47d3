"""The suffix tree sums to one, scores as counted by hand, and predicts unseen texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from loglens.llm import suffix_tree_lm as lm

SCHEMA = "doc_id long, text string, score string"


def texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(random.Random(i).choice("abcdefgh") for _ in range(5)) for i in range(400)]
    out = []
    for _ in range(n):
        own = rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randint(0, 40))
        at = rng.randint(0, len(own))
        own[at:at] = "Always the same five words".split()
        out.append("  ".join(own))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], SCHEMA)


def plain_tree(train, least, divergence, longest):
    """P(word after a context), from plain counts of all sequences."""
    counts = Counter()
    for t in train:
        own = [*(t or "").lower().split(), "</end>"]
        counts.update(tuple(own[i:i + k]) for k in range(1, longest + 2) for i in range(len(own) - k + 1))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    unknown = (sum(n == 1 for g, n in counts.items() if len(g) == 1) + 1) / (total + 2)
    successors, states = defaultdict(dict), {}
    for g, n in counts.items():
        if len(g) > 1 and n >= least:
            successors[g[:-1]][g[-1]] = (n - 0.75) / counts[g[:-1]]

    def after(context, word):
        if not context:
            return counts[(word,)] / total * (1 - unknown) if counts[(word,)] else unknown
        below = after(context[1:], word)
        return states[context].get(word, 0) + (1 - sum(states[context].values())) * below if context in states else below

    for context in sorted(successors, key=len):
        own = successors[context]
        left = 1 - sum(own.values())
        if sum(p * math.log(p / after(context[1:], w) + left) for w, p in own.items()) >= divergence:
            states[context] = own
    return after, states, [g[0] for g in counts if len(g) == 1]


def test_counts_and_base_score(spark):
    train, held = texts(60, 1), [*texts(20, 2), None, "", "never seen"]
    counts = Counter(w for t in train for w in [*t.lower().split(), "</end>"])
    total, distinct = sum(counts.values()), len(counts)
    for least in (1, 5, 1000):
        tree = lm.fit_suffix_tree(frame(spark, train), least_count=least)
        found = {r.doc_id: r for r in lm.suffix_tree_scores(frame(spark, held), tree).collect()}
        assert len(found) == len(held)
        for i, text in enumerate(held):
            own = [counts[w] for w in [*(text or "").lower().split(), "</end>"]]
            assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(c > 0 for c in own), total)
            assert math.isclose(found[i].base_score, sum(math.log10((c + 1) / (total + distinct + 1)) for c in own), abs_tol=1e-9)
        assert np.isclose(found[21].score, np.log10(60 / total * (1 - tree.unknown)))


def test_scores_equal_plain_counts_however_the_corpus_is_cut(spark, monkeypatch):
    train, held = texts(300, 3), texts(50, 4)
    monkeypatch.setattr(lm, "_CHUNK", 1500)
    for longest in (2, 3):
        after, states, words = plain_tree(train, 3, 0.05, longest)
        assert {len(c) for c in states} >= {1, 2}
        for context in ((), ("same",), ("the", "same")):
            assert math.isclose(sum(after(context, w) for w in words) + after(context, "never seen"), 1, abs_tol=1e-9)
        assert math.log(after(("the", "same"), "five")) > -0.1 > math.log(after((), "five"))
        for parts in (1, 7):
            tree = lm.fit_suffix_tree(frame(spark, train).repartition(parts), least_count=3, longest=longest)
            found = lm.suffix_tree_scores(frame(spark, held).repartition(parts), tree).collect()
            assert len(found) == len(held)
            for r in found:
                own = [*held[r.doc_id].lower().split(), "</end>"]
                expected = sum(math.log10(after(tuple(own[max(0, i - longest):i]), w)) for i, w in enumerate(own))
                assert math.isclose(r.score, expected, abs_tol=1e-4)
            assert sum(r.score for r in found) > 0.9 * sum(r.base_score for r in found)


def test_empty_tables(spark):
    tree = lm.fit_suffix_tree(frame(spark, ["a"]).limit(0))
    assert lm.suffix_tree_scores(frame(spark, ["a b"]), tree).first().n_known == 0
    assert lm.suffix_tree_scores(frame(spark, ["a b"]).limit(0), tree).count() == 0
