"""SentencePiece encoding and decoding of whole documents with a byte-pair vocabulary.

The distinct words of a batch are joined into one text and indexed by a suffix
array.  Binary search gives the range of suffixes that begin with each piece,
and so all its occurrences.  These are the edges of a lattice; sorted by the
position where they end, they are relaxed from left to right.  An edge is taken
when its piece may follow the piece that reaches its start, that is when merging
the text of both by the vocabulary's ranks gives just these two.  One path
remains, and it is the byte-pair encoding.

No piece goes on past a word into the next space or over a line's end, so words
are encoded once and documents are put together from them.  Characters outside
the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import BLOCK_BYTES, document_blocks, prepare, widened
from loglens.sources.tables import read_table

_KEPT_WORDS = 200_000
_KEPT_PAIRS = 2_000_000
_INDEXED_CHARACTERS = 400_000
_encoders: dict[int, Encoder] = {}
_WORDS = re.compile(r"\n| *[^ \n]+| +(?![^\n])")


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: text of each ordinary piece with its id and score, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a SentencePiece model file that has byte fallback and adds a leading space."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i)) for i in plain}
        if any("\n" in p or " " in p.lstrip(" ") for p in pieces):
            raise ValueError("pieces that go on past a word are not supported")
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Encoder:
    """Encodes documents in one task, remembering the words that it has seen."""

    def __init__(self, model: PieceModel) -> None:
        self.ranks = {p: -s for p, (_, s) in model.pieces.items()}
        self.texts = [p for p in sorted(model.pieces) if self._merged(p) == [p]]
        self.ids = [model.pieces[p][0] for p in self.texts]
        raw = [p.encode() for p in self.texts]
        self.sizes = np.array([len(p) for p in raw])
        self.width = int(self.sizes.max(initial=1)) + 1
        self.raw = np.array(raw, f"S{self.width}")
        self.beyond = np.array([p + b"\xff" for p in raw], f"S{self.width}")
        self.byte_ids = model.byte_ids
        # Pairs of pieces seen so far, sorted, with one last entry that no pair reaches.
        self.pairs, self.fits = np.array([np.iinfo(np.int64).max]), np.zeros(1, bool)
        self._forget()
        # For decoding: the bytes of every id.
        by_id = dict(zip(self.ids, raw)) | {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        table = [by_id.get(i, b"") for i in range(max(by_id, default=0) + 1)]
        self.id_sizes = np.array([len(x) for x in table])
        self.id_starts = np.cumsum(self.id_sizes) - self.id_sizes
        self.id_bytes = np.frombuffer(b"".join(table), np.uint8)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.found, self.ends = array("i"), array("q", [0])

    def _merged(self, text: str) -> list[str]:
        """Merge the characters of a short text by rank, the best pair first and the leftmost of equals."""
        rank, none = self.ranks.get, np.inf
        parts = list(text)
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) != none:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces a and b gives just these two; each pair is merged once."""
        keys = a * len(self.texts) + b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        new = np.unique(keys[self.pairs[at] != keys])
        if len(new):
            if len(self.pairs) > _KEPT_PAIRS:
                self.pairs, self.fits = self.pairs[-1:], self.fits[-1:]
                return self._may_follow(a, b)
            couples = [[self.texts[i], self.texts[j]] for i, j in zip(*(x.tolist() for x in np.divmod(new, len(self.texts))))]
            where = np.searchsorted(self.pairs, new)
            self.fits = np.insert(self.fits, where, [self._merged(x + y) == [x, y] for x, y in couples])
            self.pairs = np.insert(self.pairs, where, new)
            at = np.searchsorted(self.pairs, keys)
        return self.fits[at]

    def _learn(self, words: list[str]) -> None:
        """Encode new words together."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw])
        stops = np.cumsum(lengths)
        data = np.frombuffer(b"".join(raw) + bytes(self.width), np.uint8)
        n = int(stops[-1])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, self.width)[:n]).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first, last = np.searchsorted(suffixes, self.raw), np.searchsorted(suffixes, self.beyond)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        start = order[np.arange(len(piece)) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
        end = start + self.sizes[piece]
        inside = end <= np.repeat(stops, lengths)[start]
        start, end, piece = start[inside], end[inside], piece[inside]
        # Characters that no piece stands for alone get an edge of their own.
        heads = np.flatnonzero((data[:n] & 0xC0) != 0x80)
        tails = np.append(heads[1:], n)
        single, next_head = np.zeros(n, bool), np.zeros(n, np.int64)
        next_head[heads] = tails
        single[start[end == next_head[start]]] = True
        alone = ~single[heads]
        start, end = np.concatenate([start, heads[alone]]), np.concatenate([end, tails[alone]])
        piece = np.concatenate([piece, np.full(int(alone.sum()), -1)])
        # All words are relaxed side by side, by the distance from their first byte.
        begins = np.append(0, stops[:-1])
        far = end - np.repeat(begins, lengths)[start]
        order = np.lexsort((-start, far))
        start, end, piece, far = start[order], end[order], piece[order], far[order]
        reached, back = np.full(n + 1, -2), np.zeros(n + 1, np.int64)
        opens = np.zeros(n + 1, bool)
        opens[begins] = True
        steps = np.append(np.flatnonzero(np.diff(far, prepend=0)), len(far)).tolist()
        for a, b in zip(steps, steps[1:]):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            first, before = opens[s], reached[s]
            fits = first | ((before != -2) & ((before == -1) | (p == -1)))
            asked = np.flatnonzero(~first & (before >= 0) & (p >= 0))
            if len(asked):
                fits[asked] = self._may_follow(before[asked], p[asked])
            # Of several edges to one place, the longest comes last and stays.
            reached[e[fits]], back[e[fits]] = p[fits], s[fits]
        used, at = np.zeros(n + 1, bool), stops
        while len(at):
            used[at] = True
            at = back[at]
            at = at[~opens[at]]
        end = np.flatnonzero(used)
        start, piece = back[end], reached[end]
        ids, sizes = np.array(self.ids)[piece], np.where(piece >= 0, 1, end - start)
        ids, which = np.repeat(ids, sizes), np.repeat(np.arange(len(end)), sizes)
        raw = np.flatnonzero(piece[which] < 0)
        offset = raw - (np.cumsum(sizes) - sizes)[which[raw]]
        ids[raw] = np.array(self.byte_ids)[data[start[which[raw]] + offset]]
        self.known.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        bounds = len(self.found) + np.cumsum(sizes)[np.searchsorted(end, stops)]
        self.found.frombytes(ids.astype(np.int32).tobytes())
        self.ends.frombytes(bounds.astype(np.int64).tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the bounds of each text's ids."""
        if len(self.known) > _KEPT_WORDS:
            self._forget()
        words = [_WORDS.findall(f" {t}") if t else [] for t in texts]
        flat = [w for own in words for w in own]
        new = [w for w in dict.fromkeys(flat) if w not in self.known]
        size, first = 0, 0
        for i, word in enumerate(new):
            size += len(word)
            if size >= _INDEXED_CHARACTERS or i + 1 == len(new):
                self._learn(new[first:i + 1])
                size, first = 0, i + 1
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        ends = np.frombuffer(self.ends, np.int64)
        ids, sizes = _gather(np.frombuffer(self.found, np.int32), ends[at], ends[at + 1] - ends[at])
        del ends
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])]
        return ids, bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts from piece ids; bytes that are no UTF-8 become replacement characters."""
        raw, sizes = _gather(self.id_bytes, self.id_starts[ids], self.id_sizes[ids])
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        raw = raw.tobytes()
        return [raw[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(cuts, cuts[1:])]


def encoder_of(model: PieceModel) -> Encoder:
    """This process's encoder for ``model``; later tasks find the words that earlier ones learnt."""
    key = hash((tuple(model.pieces.items()), tuple(model.byte_ids)))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(model)
    return _encoders[key]


def _gather(store: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``store`` that begin at ``starts``, one after another, and their sizes."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return store[shift + np.arange(len(shift))], sizes


def encode_documents(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``n_pieces`` of each whole ``text``.

    With ``verify``, the ids are decoded again and ``round_trip`` says whether
    that gave the text.  Null and empty texts have no pieces.  Columns of these
    names are replaced; rows stay as they are.
    """
    added = {"piece_ids": "array<int>", "n_pieces": "int"} | ({"round_trip": "boolean"} if verify else {})
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for first, last, _, _ in document_blocks(batch.column("text"), 2 * BLOCK_BYTES):
                rows = batch.slice(first, last - first)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                ids, bounds = encoder.encode(texts)
                new = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(np.diff(bounds).astype(np.int32))]
                if verify:
                    new.append(pa.array([a == b for a, b in zip(encoder.decode(ids, bounds), texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *new], [*kept, *added])

    return prepare(docs).select(*kept).mapInArrow(run, widened(docs.select(*kept), added))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``text`` made from ``piece_ids``; null ids give an empty text."""
    kept = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                lists = [np.array(x or [], np.int64) for x in rows.column("piece_ids").to_pylist()]
                texts = encoder.decode(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return prepare(encoded).select(*kept).mapInArrow(run, widened(encoded.select(*kept), {"text": "string"}))


def model_path(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, each decoded again and compared with its text."""
    docs = read_table(spark, data_dir, "documents", spread=False).select("doc_id", "text")
    return encode_documents(docs, PieceModel.load(model_path()), verify=True).select(
        "doc_id", "n_pieces", F.coalesce("round_trip", F.lit(False)).alias("round_trip"), "piece_ids")
