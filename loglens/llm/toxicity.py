"""Toxic spans and document scores from a linear-chain conditional random field.

A two-state chain (clean, toxic) runs over the words of a document.  A word's
evidence is its spelling alone: the word and its first letters, which also catch
inflected forms.  Training takes documents with a toxic label of 0 or 1; in a
toxic document, the words whose spelling hardly occurs in clean ones are the
labelled toxic tokens.  Marginals of the forward-backward recursion give the
offending spans, and their sum gives the document's score.

Most words carry no evidence.  The recursion crosses a stretch of such words in
one step, with a power of the chain's constant transfer matrix, so its cost
follows the suspicious words and not the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import NOT_LETTERS, Words, document_blocks, prepare, span_hashes
from loglens.sources.tables import read_table

PREFIXES = (4, 5, 6)
_SEGMENT = 32
_FAR = 64


@dataclass
class ToxicityModel:
    """Spelling features with their weights, the chain's parameters and the score's calibration."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    intercept: float = -20.0


def _spellings(words: Words) -> np.ndarray:
    """Feature hashes of each word, one column for the word and one for each prefix it has."""
    columns = [words.hashes]
    for length in PREFIXES:
        long = words.ends - words.starts >= length
        ends = np.where(long, words.starts + length, words.ends)
        columns.append(span_hashes(words.prefix, words.starts, ends))
    return np.stack(columns, 1)


def _evidence(spellings: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that have features of the model, and their summed weights."""
    if not len(model.features) or not len(spellings):
        return np.zeros(0, np.int64), np.zeros(0)
    at = np.searchsorted(model.features, spellings).clip(max=len(model.features) - 1)
    hit = model.features[at] == spellings
    hit[:, 1:] &= spellings[:, 1:] != spellings[:, :-1]
    found = np.flatnonzero(hit.any(1))
    return found, (model.weights[at[found]] * hit[found]).sum(1)


def _chain_gradient(scores: np.ndarray, real: np.ndarray, labels: np.ndarray, moves: np.ndarray):
    """Gradients of the log likelihood by each word's toxic score and by the moves between states."""
    n, length = scores.shape
    emit = np.ones((length, n, 2))
    emit[:, :, 1] = np.exp(np.clip(scores.T, -30, 30))
    step = np.exp(moves)
    forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
    forward[0] = emit[0] / emit[0].sum(1, keepdims=True)
    for i in range(1, length):
        a = (forward[i - 1] @ step) * emit[i]
        forward[i] = a / a.sum(1, keepdims=True)
    for i in range(length - 2, -1, -1):
        b = (backward[i + 1] * emit[i + 1]) @ step.T
        backward[i] = b / b.sum(1, keepdims=True)
    state = forward * backward
    toxic = (state[:, :, 1] / state.sum(2)).T
    by_move = np.zeros((2, 2))
    both = real[:, 1:] & real[:, :-1]
    pair = forward[:-1, :, :, None] * step * (emit[1:] * backward[1:])[:, :, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    for i in (0, 1):
        for j in (0, 1):
            seen = ((labels[:, :-1] == i) & (labels[:, 1:] == j) & both).sum()
            by_move[i, j] = seen - (pair[:, :, i, j].T * both).sum()
    return (labels - toxic) * real, by_move


def _first_of_copies(texts: list[str]) -> list[int]:
    """Rows that share none of four minwise word runs with an earlier row.

    Copies of one document would make any of its words look typical of its label.
    """
    seen: set[tuple[int, int]] = set()
    kept, row = [], 0
    for _, _, data, offsets in document_blocks(pa.array(texts, pa.string())):
        for runs in Words(data, offsets, NOT_LETTERS).shingle_sets(5):
            own = {(k, int((runs * np.uint64(2 * k + 1) * np.uint64(0x9E3779B97F4A7C15)).min())) for k in range(4) if len(runs)}
            if not own & seen:
                kept.append(row)
            seen |= own
            row += 1
    return kept


def fit_toxicity(texts: list[str], labels: list[int], ratio: float = 15.0, steps: int = 60) -> ToxicityModel:
    """Train on documents with labels 0 or 1.

    A spelling becomes a feature when it is ``ratio`` times as frequent in toxic
    documents as in clean ones, and so clearly that no spelling of its length
    is likely to be by chance (a likelihood ratio above 20 times their number).
    Of near copies, the first alone is counted.
    Without documents of both labels, every score is the share of toxic ones.
    """
    kept = _first_of_copies(texts)
    texts, labels = [texts[i] for i in kept], np.array(labels, np.int64)[kept]
    model = ToxicityModel()
    if not 0 < labels.sum() < len(labels):
        model.intercept = 20.0 if labels.any() else -20.0
        return model
    parts, owner, row = [], [], 0
    for _, _, data, offsets in document_blocks(pa.array(texts, pa.string())):
        words = Words(data, offsets, NOT_LETTERS)
        parts.append(_spellings(words))
        owner.append(np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(words.bounds)))
        row += len(offsets) - 1
    spellings, owner = np.concatenate(parts), np.concatenate(owner)
    n1, n0 = labels.sum(), (1 - labels).sum()
    toxic_word, chosen = labels[owner] == 1, []
    for column in range(spellings.shape[1]):
        pairs = pd.DataFrame({"f": spellings[:, column], "d": owner, "y": toxic_word}).drop_duplicates(["f", "d"])
        counts = pairs.groupby("f")["y"].agg(["sum", "count"])
        toxic, rest = counts["sum"], counts["count"] - counts["sum"]
        odds = (toxic / n1) / ((rest + 0.5) / n0)
        share = counts["count"] / len(labels)
        surprise = toxic * np.log((toxic / n1 / share).clip(1e-9)) + rest * np.log((rest / n0 / share).clip(1e-9))
        chosen.append(counts.index[(surprise >= math.log(20 * len(counts))) & (odds >= ratio)].to_numpy(np.uint64))
    chosen = np.unique(np.concatenate(chosen))
    model.features = chosen
    model.weights = np.full(len(chosen), 1.0)
    if not len(chosen):
        model.intercept = math.log(n1 / n0)
        return model

    # Labelled tokens, cut into segments that the recursion takes side by side.
    found, _ = _evidence(spellings, model)
    token_labels = np.zeros(len(owner), np.int64)
    token_labels[found] = labels[owner[found]]
    near = np.unique(found // _SEGMENT)
    index = near[:, None] * _SEGMENT + np.arange(_SEGMENT)
    real = index < len(owner)
    index = index.clip(max=len(owner) - 1)
    at = np.searchsorted(model.features, spellings[index]).clip(max=len(model.features) - 1)
    hit = model.features[at] == spellings[index]
    hit[..., 1:] &= spellings[index][..., 1:] != spellings[index][..., :-1]
    speed = 0.3
    moments = np.zeros((2, len(chosen) + 5))
    for step in range(1, steps + 1):
        scores = model.bias + (model.weights[at] * hit).sum(2)
        by_word, by_move = _chain_gradient(scores, real, token_labels[index], model.moves)
        by_weight = np.bincount(at.ravel(), (hit * by_word[..., None]).ravel(), len(chosen)) - 0.1 * model.weights
        gradient = np.concatenate([by_weight, [by_word.sum()], by_move.ravel() - 0.1 * model.moves.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        change = speed * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-6)
        model.weights = model.weights + change[:-5]
        model.bias += change[-5]
        model.moves = model.moves + change[-4:].reshape(2, 2)
        model.moves[0, 0] = 0.0

    # Calibration: a logistic curve over the logarithm of the expected number of toxic words.
    bounds = np.searchsorted(owner, np.arange(len(labels) + 1))
    seen = np.array([math.log(1e-3 + sum(p for _, p in spans)) for spans in _marginals(spellings, bounds, model)])
    a, b = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * seen + b)))
        w = p * (1 - p) + 1e-6
        hessian = np.array([[(w * seen * seen).sum() + 1, (w * seen).sum()], [(w * seen).sum(), w.sum() + 1e-3]])
        a, b = np.array([a, b]) + np.linalg.solve(hessian, [((labels - p) * seen).sum() - a, (labels - p).sum()])
    model.slope, model.intercept = float(a), float(b)
    return model


def _marginals(spellings: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> Iterator[list[tuple[int, float]]]:
    """For each document, (word, probability of being toxic) of the words that have evidence."""
    found, weights = _evidence(spellings, model)
    cuts = np.searchsorted(found, bounds).tolist()
    step = np.exp(model.moves)
    plain = step * np.array([1.0, math.exp(model.bias)])
    # Crossing g words without evidence; after many, the matrix only changes by a factor.
    cross = [np.eye(2)]
    for _ in range(_FAR):
        m = cross[-1] @ plain
        cross.append(m / m.sum())
    cross = [(m @ step).ravel().tolist() for m in cross]
    for first, last, begin, end in zip(cuts[:-1], cuts[1:], bounds[:-1].tolist(), bounds[1:].tolist()):
        if first == last:
            yield []
            continue
        at = found[first:last].tolist()
        emit = np.exp(np.clip(model.bias + weights[first:last], -30, 30)).tolist()
        forward, x, y = [], 1.0, 1.0
        for i, (word, e) in enumerate(zip(at, emit)):
            gap = word - (at[i - 1] + 1 if i else begin)
            if i or gap:
                if not i:
                    x, y, gap = 1.0, math.exp(model.bias), gap - 1
                a, b, c, d = cross[min(gap, _FAR)]
                x, y = x * a + y * c, x * b + y * d
            y *= e
            x, y = x / (x + y), y / (x + y)
            forward.append((x, y))
        out, u, v = [], 1.0, 1.0
        ahead = end - at[-1] - 1
        if ahead:
            a, b, c, d = cross[min(ahead - 1, _FAR)]
            e = math.exp(model.bias)
            u, v = a + b * e, c + d * e
        for i in range(len(at) - 1, -1, -1):
            x, y = forward[i]
            out.append((at[i], y * v / (x * u + y * v)))
            if i:
                a, b, c, d = cross[min(at[i] - at[i - 1] - 1, _FAR)]
                u, v = a * u + b * v * emit[i], c * u + d * v * emit[i]
                u, v = u / (u + v), v / (u + v)
        yield out[::-1]


def _score(model: ToxicityModel, id_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in document_blocks(batch.column("text")):
                words = Words(data, offsets, NOT_LETTERS)
                scores, spans = [], []
                for i, marks in enumerate(_marginals(_spellings(words), words.bounds, model)):
                    x = model.slope * math.log(1e-3 + sum(p for _, p in marks)) + model.intercept
                    scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, x)))))
                    begin, own = offsets[i], []
                    for word, p in marks:
                        if p >= 0.5:
                            start, end = words.starts[word], words.ends[word]
                            # Characters are the bytes that don't continue another.
                            at = int(((data[begin:start] & 0xC0) != 0x80).sum())
                            own.append({"start": at, "end": at + int(((data[start:end] & 0xC0) != 0x80).sum())})
                    spans.append(own)
                yield pa.RecordBatch.from_arrays([
                    batch.column(id_column).slice(first, last - first), pa.array(scores, pa.float64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ], [id_column, "score", "spans"])

    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = 4000, characters: int = 20_000) -> tuple[list, list]:
    """Texts and labels of at most ``documents`` labelled rows, a quarter of them toxic where there are enough.

    Rows come in the order of a hash of their id.  Texts of more than
    ``characters`` are left out of training (not of scoring), which bounds what
    reaches the driver.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    order = F.xxhash64("doc_id", F.lit(11))
    some = known.where("toxic = 1").orderBy(order).limit(documents // 4).unionByName(
        known.where("toxic = 0").orderBy(order).limit(3 * documents // 4))
    rows = docs.select("doc_id", "text").where(F.length("text") <= characters).join(
        F.broadcast(some), "doc_id").select("text", "toxic").limit(documents).collect()
    return [r.text for r in rows], [r.toxic for r in rows]


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``spans``, character offsets of toxic words.

    Null and empty texts have no evidence and score lowest.  Repeated rows are
    scored alike; other columns are ignored; an empty table gives no rows.
    """
    return prepare(docs).select("doc_id", "text").mapInArrow(
        _score(model, "doc_id"), "doc_id long, score double, spans array<struct<start int, end int>>")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, trained on ``labels`` (doc_id, toxic)."""
    model = fit_toxicity(*labelled_sample(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [s < threshold for part in _score(model, "text")([batch]) for s in part.column("score").to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return prepare(docs).mapInArrow(run, docs.schema)


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the ids.

    ``held_out`` marks the fifth whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents", spread=False)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(*labelled_sample(docs, read_table(spark, data_dir, "labels", spread=False).where(~held_out)))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
