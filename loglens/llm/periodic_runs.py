"""Stretches of words that repeat with a period, such as looping output of a text generator.

A run is a maximal stretch of words with a smallest period.  Every run repeats a
Lyndon word: a word that sorts before all of its own suffixes, by one of the two
orders of the alphabet.  The Lyndon word that starts at each position comes out
of the first phase of Baier's suffix sorter, which groups suffixes by it; where
such a word follows itself, it is extended as far as words one period apart are equal.

Runs are wanted only from a number of repetitions on.  In such a run each word recurs within
a short distance for a long stretch, which few texts do anywhere; only these stretches are grouped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.text_blocks import document_blocks, prepare, widened


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position.

    Groups hold the positions whose suffixes share a known Lyndon prefix, and
    are taken from the highest on.  Before each of a group's positions lies the
    nearest one of a lower group: the group's prefix, as often as it follows
    there, lengthens that one's prefix, which moves it to a new group just above
    its old one.  A group's prefixes are final when its turn comes.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    cuts = np.flatnonzero(np.diff(ranks[order], prepend=-1)) if n else order
    # A group is named by its first place in the order of all suffixes; `first_of` finds it by the place after its last.
    members, first_of, length, group = {}, {}, {}, np.empty(n, np.int64)
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), n]):
        members[a], first_of[b], length[a] = set(order[a:b].tolist()), a, 1
        group[order[a:b]] = a
    group, left, right = group.tolist(), list(range(-1, n)), list(range(1, n + 2))
    out, end = [0] * n, n
    while end:
        start = first_of[end]
        own, follows = length[start], {}
        for i in sorted(members[start]):
            out[i] = own
            before, after = left[i], right[i]
            left[after], right[before] = before, after
            if before >= 0:
                follows[before] = follows.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in follows.items():
            moves.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moves, reverse=True):
            moved, stay = moves[times, old], members[old]
            top = old + len(stay)
            new = top - len(moved)
            if new > old:
                stay.difference_update(moved)
                first_of[new] = old
                members[new], first_of[top] = set(moved), new
                for i in moved:
                    group[i] = new
            length[new] = length[old] + times * own
        end = start
    return np.array(out, np.int64)


def _stretches(words: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """The parts of a text that can hold runs of at least ``repeats`` periods.

    In a run of period q, any q words or fewer that follow the first q have an
    equal sequence q before them.  So for each power of two up to q, sequences of so many
    words are numbered, and long stretches listed in which the last equal one is near.
    Sequences that occur once can't begin longer ones that repeat, so few are left after some steps.
    """
    n, scale, found = len(words), 1, []
    at, keys = np.arange(n), words
    while repeats * scale <= n and len(at):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        same = keys[1:] == keys[:-1]
        near = np.zeros(n + 2, bool)
        near[at[1:][same & (np.diff(at) < 2 * scale)] + 1] = True
        turns = np.flatnonzero(near[1:] != near[:-1])
        starts, ends = turns[::2], turns[1::2]
        long = ends - starts > (repeats - 2) * scale
        found += zip((starts[long] - 2 * scale).tolist(), (ends[long] + scale).tolist())
        number = np.full(n + scale, -1)
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        number[at[again]] = np.cumsum(np.concatenate([[0], ~same]))[again]
        at = np.flatnonzero((number[:n] >= 0) & (number[scale:] >= 0))
        keys = number[at] * n + number[at + scale]
        scale *= 2
    merged: list[list[int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return [(max(0, a), min(n, b)) for a, b in merged]


def _equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        differ = a[done:done + step][:n - done] != b[done:done + step][:n - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return n


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """The runs of an array of word numbers: (start, length, period), in order.

    They have at least ``repeats`` periods (3 or more) and ``least`` words.
    """
    found = set()
    for a, b in _stretches(words, repeats):
        ranks = np.unique(words[a:b], return_inverse=True)[1]
        for ranks in (ranks, ranks.max() - ranks):
            roots = lyndon_lengths(ranks)
            # A run with three periods and a part holds its root at least twice in a row.
            at = np.arange(len(roots))
            after = at + roots
            twice = after < len(roots)
            twice[twice] = roots[after[twice]] == roots[twice]
            done: dict[int, int] = {}
            for i, q in zip((np.flatnonzero(twice) + a).tolist(), roots[twice].tolist()):
                if i + q < done.get(q, 0):
                    continue
                start = i - _equal_for(words[:i][::-1], words[:i + q][::-1])
                done[q] = end = i + q + _equal_for(words[i:], words[i + q:])
                if end - start >= max(least, repeats * q):
                    found.add((start, end - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _runs_of_each(texts: list[list[bytes]], repeats: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each of many texts, found together: between two texts stands a number that occurs once."""
    numbers: dict[bytes, int] = {}
    joined: list[int] = []
    firsts = []
    for i, words in enumerate(texts):
        firsts.append(len(joined))
        joined += [numbers.setdefault(w, len(numbers)) for w in words]
        joined.append(-1 - i)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, q in find_runs(np.array(joined, np.int64), repeats, least):
        text = bisect_right(firsts, start) - 1
        out[text].append((start - firsts[text], length, q))
    return out


def _kept(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """The numbers of the words that no run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, q in runs:
        change[start + q] += 1
        change[start + length] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]) == 0)


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with the ``runs`` of words of each text, and ``collapsed``, the text with one period of each.

    ``docs`` needs ``text``; its columns stay, but for ones named like the new
    columns.  Words are the maximal runs of characters other than ASCII white
    space, compared exactly.  ``runs`` holds ``start`` (a word number from 0),
    ``length`` and ``period`` of every stretch of at least ``repeats`` periods
    and ``least`` words, by start, then period.  ``collapsed`` joins by single spaces the
    words that no run contains after its first period.

    Texts that are null or have no words have no runs and an empty ``collapsed``;
    repeated rows are each answered.  A task holds about 1 MB of texts at a
    time, or one longer text.
    """
    kind = {"runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}
    kept = docs.select(*[c for c in docs.columns if c.lower() not in kind])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in document_blocks(batch.column("text")):
                raw = data.tobytes()
                words = [raw[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                runs, texts = [], []
                for own, found in zip(words, _runs_of_each(words, repeats, least)):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    texts.append(b" ".join([own[i] for i in _kept(len(own), found).tolist()] if found else own).decode())
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, run_type), pa.array(texts, pa.string())],
                                                 [*part.schema.names, *kind])

    return prepare(kept).mapInArrow(run, widened(kept, kind))


def run_report(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """What repeats in each document: the number of runs, the one with the most periods, and digests.

    Of the run with the greatest length by period (of equal ones the first, then the one with the
    smallest period) ``start``, ``length``, ``period`` and ``exponent_milli``
    are given, null without runs.  ``runs_sha256`` covers the lines
    'start,length,period' of all runs, ``collapsed_sha256`` the collapsed text.
    """
    found = periodic_runs(docs.select("doc_id", "text"), repeats, least)
    # Greater ratios first: a.length / a.period against b.length / b.period, without rounding.
    more = "a.length * b.period > b.length * a.period"
    top = F.expr(f"aggregate(runs, runs[0], (b, a) -> IF({more}, a, b))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, top).alias("top"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                        F.expr("top.length * 1000 div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
