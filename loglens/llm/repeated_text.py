"""Repeated passages: every string of a given length that occurs more than once.

The candidates are suffixes, ordered by what they begin with, and a suffix is a
repeat when the order puts it beside another that shares its first ``length``
bytes.  Ordering all suffixes of a corpus would move many times its size, so
they are first dealt out by anchors: of each window of ``length`` bytes, the
least hash of a shorter string in it.  Equal windows have equal anchors at
equal offsets, so all copies of a window meet at one anchor, and an anchor that
occurs once ends the matter for its windows.

Around a repeated anchor lies a piece of text that holds all its windows.
Equal pieces are whole repeats and are settled by counting.  Only one of each
distinct piece is compared further, with the suffixes of the others at its
anchor: the previous factor of a suffix is the nearest earlier position in the
run of suffixes that share its beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import (document_blocks, mix, powers, prefix_hashes, prepare, settle,
                                     span_hashes, string_buffers, unused_name, widened)
from loglens.sources.tables import read_table

#: What ``remove_repeats`` tells of each document, with SQL types.
REPORT_COLUMNS = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}

_GROUP_BYTES = 1 << 20
#: Blocks whose arrays fit a core's cache: every byte of the corpus goes through them.
_CACHED_BYTES = 1 << 15


def _core(length: int) -> int:
    """Length of the strings whose hashes choose the anchor of a window."""
    return max(1, 3 * length // 8)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def _find_anchors(length: int):
    """A mapInArrow function: anchor and surrounding piece, hashed, of every window."""
    core = _core(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in document_blocks(batch.column("text"), _CACHED_BYTES):
                if len(data) < length:
                    continue
                prefix = prefix_hashes(data)
                rank = (prefix[core:] - prefix[:-core]) * powers(len(prefix) - core)[1]
                rank &= np.uint64(0xFFFFFFFF00000000)
                rank |= np.arange(len(rank), dtype=np.uint64)
                least = _sliding_least(rank, length - core + 1)
                inside = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least)) >= length
                found = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                if not len(found):
                    continue
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
                row = np.searchsorted(offsets, found, "right") - 1
                start = np.maximum(offsets[row], found - (length - core))
                end = np.minimum(offsets[row + 1], found + length)
                content = mix(span_hashes(prefix, start, end) + (found - start).astype(np.uint64))
                rows = batch.select(["doc_id", "row_key"]).slice(first, last - first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("row_key"), pa.array((found - offsets[row]).astype(np.int32)),
                    pa.array(span_hashes(prefix, found, found + core).view(np.int64)), pa.array(content.view(np.int64)),
                ], ["doc_id", "row_key", "pos", "anchor", "content"])

    return run


def _cut_pieces(length: int):
    """A mapInArrow function: the text around each listed anchor of a document."""
    core = _core(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            data, offsets = string_buffers(batch.column("text"))
            for i, (doc_id, row_key, marks) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "marks")))):
                begin, end = int(offsets[i]), int(offsets[i + 1])
                for mark in marks:
                    at = begin + mark["pos"]
                    start = max(begin, at - (length - core))
                    out.append((mark["anchor"], mark["crowded"], doc_id, row_key, mark["pos"], at - start,
                                data[start:min(end, at + length)].tobytes()))
                if len(out) >= 10_000 or i + 1 == batch.num_rows and out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*out), _PIECE_TYPES)], _PIECE_NAMES)
                    out = []

    return run


_PIECES = "anchor long, crowded boolean, doc_id long, row_key long, pos int, before int, piece binary"
_PIECE_NAMES = [x.split()[0] for x in _PIECES.split(", ")]
_PIECE_TYPES = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]


def _suffixes(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows in the pieces: piece number, offset in its document, and hash of what the suffix begins with.

    The hash also covers the anchor and the offset from it, so that a window
    that lies in two pieces of its document doesn't count as its own copy.
    """
    pieces = batch.column("piece")
    sizes = np.diff(np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]).astype(np.int64)
    raw = np.frombuffer(pieces.buffers()[2], np.uint8)
    first = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset]
    raw = raw[first:first + sizes.sum()]
    counts = np.maximum(0, sizes - length + 1)
    piece = np.repeat(np.arange(len(sizes)), counts)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[piece] + inner
    away = inner - np.array(batch.column("before"))[piece]
    anchor = np.array(batch.column("anchor")).view(np.uint64)[piece]
    key = mix(span_hashes(prefix_hashes(raw), start, start + length) ^ mix(anchor + away.astype(np.uint64)))
    return piece, np.array(batch.column("pos"))[piece] + away, key


def _spans(batch: pa.RecordBatch, piece: np.ndarray, offset: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of neighbouring windows as byte spans of their documents."""
    opens = np.ones(len(piece), bool)
    opens[1:] = (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)
    closes = np.append(opens[1:], True) if len(opens) else opens
    return pa.RecordBatch.from_arrays([
        batch.column("row_key").take(pa.array(piece[opens])), pa.array(offset[opens].astype(np.int32)),
        pa.array((offset[closes] + length).astype(np.int32))], ["row_key", "start", "end"])


def _match_pieces(length: int, keep_first: bool):
    """A mapInArrow function over pieces sorted by anchor and position: the repeated spans."""

    def match(batch: pa.RecordBatch) -> pa.RecordBatch:
        piece, offset, key = _suffixes(batch, length)
        order = np.argsort(key, kind="stable")
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = key[order][1:] == key[order][:-1]
        # Positions of a run ascend: all but the first have a previous factor.
        repeated = np.sort(order[same[:-1] if keep_first else same[:-1] | same[1:]])
        return _spans(batch, piece[repeated], offset[repeated], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = np.array(batch.column("anchor"))
            # Complete groups go together; the last one may continue in the next batch.
            edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            done = 0
            size = sum(b.column("piece").nbytes for b in held)
            sizes = np.cumsum([len(x) for x in batch.column("piece").to_pylist()])
            for edge in [0, *edges.tolist()] if held and held[-1].column("anchor")[-1].as_py() != anchors[0] else edges.tolist():
                if size + (sizes[edge - 1] if edge else 0) - (sizes[done - 1] if done else 0) >= _GROUP_BYTES:
                    held.append(batch.slice(done, edge - done))
                    yield match(_one(held))
                    held, done, size = [], edge, 0
            held.append(batch.slice(done))
        if held:
            yield match(_one(held))

    return run


def _one(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _list_suffixes(length: int):
    """A mapInArrow function: every window of the pieces as a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                piece, offset, key = _suffixes(part, length)
                rows = part.select(["doc_id", "row_key"]).take(pa.array(piece))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(offset.astype(np.int32)), pa.array(key.view(np.int64))],
                                                 ["doc_id", "row_key", "start", "suffix"])

    return run


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = False, crowd: int = 20_000) -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that also start elsewhere.

    Returns ``row_key`` (hash of id and text) and ``spans``, a list of
    (start, end), which may overlap; documents without repeats have no row.
    With ``keep_first``, the first copy in the order of doc_id and position is
    no repeat.  An anchor with more than ``crowd`` distinct pieces around it is
    not brought together: its windows are counted as rows of their own.
    """
    core = _core(length)
    keyed = prepare(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    anchors = settle(keyed.mapInArrow(_find_anchors(length), "doc_id long, row_key long, pos int, anchor long, content long"), "anchors")
    place = F.struct("doc_id", "row_key", "pos")
    pieces = settle(anchors.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "pieces")

    whole = anchors.join(pieces.where("copies > 1"), ["anchor", "content"])
    if keep_first:
        whole = whole.where(place != F.col("first"))
    whole = whole.select("row_key", (F.col("pos") - (length - core)).alias("start"), (F.col("pos") + length).alias("end"))

    kinds = pieces.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    marks = pieces.join(kinds, "anchor").select(
        "first.row_key", F.struct("anchor", F.col("first.pos").alias("pos"), (F.col("kinds") > crowd).alias("crowded")).alias("mark"))
    marks = marks.groupBy("row_key").agg(F.collect_list("mark").alias("marks"))
    cut = settle(keyed.join(marks, "row_key").select("doc_id", "row_key", "text", "marks")
                 .mapInArrow(_cut_pieces(length), _PIECES), "cut-pieces")
    some = (cut.where("not crowded").dropDuplicates(["anchor", "row_key", "pos"]).repartition("anchor")
            .sortWithinPartitions("anchor", "doc_id", "row_key", "pos")
            .mapInArrow(_match_pieces(length, keep_first), "row_key long, start int, end int"))
    windows = cut.where("crowded").dropDuplicates(["anchor", "row_key", "pos"]).mapInArrow(
        _list_suffixes(length), "doc_id long, row_key long, start int, suffix long")
    spot = F.struct("doc_id", "row_key", "start")
    runs = windows.groupBy("suffix").agg(F.count("*").alias("n"), F.min(spot).alias("first")).where("n > 1")
    crowded = windows.join(runs, "suffix")
    if keep_first:
        crowded = crowded.where(spot != F.col("first"))
    crowded = crowded.select("row_key", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(some).unionByName(crowded).groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut_spans(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """The spans within 0 to ``size``, merged where they touch."""
    merged: list[list[int]] = []
    for start, end in sorted((max(0, s["start"]), min(size, s["end"])) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """``docs`` without their repeated strings, and what was removed.

    ``docs`` needs ``doc_id`` and ``text``; its columns stay, with the remaining
    text.  Added are ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the remaining bytes; they replace columns of
    the same names.  Texts are taken as UTF-8 bytes; of a character that a cut
    divides, ``text`` drops the rest.  A null text counts as empty and stays
    null.  Rows that repeat both id and text are copies of each other, but
    ``keep_first`` can't tell them apart and keeps both.
    """
    key, marks = unused_name(docs, "row_key"), unused_name(docs, "spans")
    found = repeated_spans(docs, length, keep_first).select(F.col("row_key").alias(key), F.col("spans").alias(marks))
    added = REPORT_COLUMNS
    kept = [c for c in docs.columns if c.lower() not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column(marks).to_pylist()):
                raw = (text or "").encode()
                cuts = _cut_spans(spans, len(raw))
                left = b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in cuts)], [*(s for s, _ in cuts), len(raw)])) if cuts else raw
                texts.append(left.decode(errors="ignore") if cuts else text)
                rows.append((len(raw), len(raw) - len(left), len(cuts), hashlib.sha256(left).hexdigest()))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in kept]
            new = list(zip(*rows)) or [[]] * len(added)
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(x, pa.string() if t == "string" else pa.int64()) for x, t in zip(new, added.values())],
                [*kept, *added])

    marked = docs.select(*kept).withColumn(key, F.xxhash64("doc_id", "text")).join(found, key, "left").drop(key)
    return marked.mapInArrow(run, widened(docs.select(*kept), added))


def repeats_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur more than once."""
    docs = read_table(spark, data_dir, "documents", spread=False).select("doc_id", "text")
    return remove_repeats(docs).drop("text")
