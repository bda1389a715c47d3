"""Toxicity scores: held-out accuracy, spans, and the recursion against enumeration of all paths."""

import itertools
import random

import numpy as np
import pyarrow as pa

from loglens.llm import toxicity as tx
from loglens.llm.text_blocks import Words, string_buffers

BAD = ["grumbok", "grumbokke", "zzyrt"]  # made-up insults


def texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    out, labels = [], []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(3, 120))
        if i % 4 == 0:
            for _ in range(rng.randint(1, 4)):
                own.insert(rng.randrange(len(own)), rng.choice(BAD) + rng.choice(["", "!", ","]))
        out.append(" ".join(own))
        labels.append(int(i % 4 == 0))
    return out, labels


def test_unseen_documents_and_spans(spark):
    model = tx.fit_toxicity(*texts(400, 1))
    held, labels = texts(200, 2)
    held += [None, "", "é grumbok, fine"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(held)], "doc_id long, text string, score long")
    found = {r.doc_id: r for r in tx.toxicity_scores(docs, model).collect()}
    assert len(found) == len(held)
    assert [int(found[i].score >= 0.5) for i in range(200)] == labels
    assert found[200].score == found[201].score < 0.5
    assert [(s.start, s.end) for s in found[202].spans] == [(2, 9)]


def test_marginals_equal_enumeration():
    model = tx.fit_toxicity(*texts(400, 1))
    for text in ("a grumbok b c zzyrt d", "zzyrt zzyrt", "a b zzyrt"):
        data, offsets = string_buffers(pa.array([text]))
        words = Words(data, offsets, tx.NOT_LETTERS)
        spell = tx._spellings(words)
        at, weights = tx._evidence(spell, model)
        score = np.full(len(words.starts), model.bias)
        score[at] += weights
        total, toxic = 0.0, np.zeros(len(score))
        for path in itertools.product((0, 1), repeat=len(score)):
            p = np.exp(sum(score[i] for i, s in enumerate(path) if s) + sum(model.moves[a, b] for a, b in zip(path, path[1:])))
            total += p
            toxic += p * np.array(path)
        found = next(tx._marginals(spell, words.bounds, model))
        assert [w for w, _ in found] == at.tolist()
        assert np.allclose([p for _, p in found], (toxic / total)[at])


def test_filter_keeps_columns_and_clean_rows(spark):
    rows, labels = texts(400, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)] + [(None, None, None)], "doc_id long, text string, score string")
    marks = spark.createDataFrame([(i, y) for i, y in enumerate(labels)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    left = tx.without_toxic(docs, marks)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, y in enumerate(labels) if not y} | {None}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert tx.without_toxic(docs, none).count() == 1
    assert tx.without_toxic(docs.limit(0), none).count() == 0
