"""Repeated strings against a count of every window."""

import hashlib
import random
from collections import defaultdict

import pytest

from loglens.llm import repeated_text as rt

SCHEMA = "doc_id long, text string, n_spans string"


def every_window(rows, length, keep_first=False):
    places = defaultdict(list)
    raw = [(t or "").encode() for _, t in rows]
    for i in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        for s in range(len(raw[i]) - length + 1):
            places[raw[i][s:s + length]].append((i, s))
    gone = [bytearray(len(r)) for r in raw]
    for at in places.values():
        for i, s in (at[1:] if keep_first else at if len(at) > 1 else ()):
            gone[i][s:s + length] = b"\1" * length
    out = []
    for (d, _), r, g in zip(rows, raw, gone):
        left = bytes(c for c, x in zip(r, g) if not x)
        runs = sum(bool(x) and not (i and g[i - 1]) for i, x in enumerate(g))
        out.append((d, len(r), len(r) - len(left), runs, hashlib.sha256(left).hexdigest()))
    return sorted(out)


def corpus():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("ab cdé") for _ in range(n))
    shared = [text(n) for n in (30, 40, 41, 45, 60, 90, 150, 300)]
    out = [None, "", "short", "ab" * 200, "x" * 39, "x" * 40, "x" * 41, "x" * 500]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts += [text(rng.randint(0, 60)), rng.choice(shared)[rng.randint(0, 3):]]
        out.append("".join(parts))
    out += out[-5:] + [out[-1][1:] + "!"]
    rng.shuffle(out)
    return [(2 * i, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_every_window(spark, keep_first):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)
    found = rt.remove_repeats(docs, 40, keep_first).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == every_window(rows, 40, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_crowded_anchors_and_small_groups_agree(spark, keep_first, monkeypatch):
    docs = spark.createDataFrame([(d, t, "x") for d, t in corpus()], SCHEMA)
    sides = [{r.row_key: rt._cut_spans([s.asDict() for s in r.spans], 10 ** 6)
              for r in rt.repeated_spans(docs, 40, keep_first, crowd).collect()} for crowd in (0, 10 ** 6)]
    assert sides[0] == sides[1]


def test_groups_span_batches():
    import pyarrow as pa
    rng = random.Random(4)
    rows = sorted((rng.randrange(40), False, i, i, 25, 25, bytes(rng.choices(b"ab", k=3)) + b"c" * 62) for i in range(300))
    batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), rt._PIECE_TYPES)], rt._PIECE_NAMES)
    spans = lambda parts: sorted(x for b in rt._match_pieces(40, False)(iter(parts)) for x in zip(*b.to_pydict().values()))
    whole = spans([batch])
    rt_bytes, rt._GROUP_BYTES = rt._GROUP_BYTES, 500
    try:
        assert spans([batch.slice(i, 7) for i in range(0, 300, 7)]) == whole != []
    finally:
        rt._GROUP_BYTES = rt_bytes


def test_empty_table_and_repeated_rows(spark):
    assert rt.remove_repeats(spark.createDataFrame([], SCHEMA), 40).collect() == []
    docs = spark.createDataFrame([(1, "x y" * 30, None)] * 2 + [(None, None, None)], SCHEMA)
    assert sorted(r.n_removed for r in rt.remove_repeats(docs, 40).collect()) == [0, 90, 90]
