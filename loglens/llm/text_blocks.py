"""Helpers that several corpus operators share: word hashes over Arrow text and written tables.

Operators that need more than built-in functions read their text through
``mapInArrow``.  The helpers here turn a batch into blocks of whole documents
of about ``BLOCK_BYTES``, so that a task's memory follows the block (or its one
longest document), not the batch.  Words are the maximal runs of bytes other
than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loglens.session import shared_dir, ship_package

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Separators that leave only letters and bytes of non-ASCII characters in words.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: The same, with digits kept as well.
NOT_LETTERS_OR_DIGITS = NOT_LETTERS.copy()
NOT_LETTERS_OR_DIGITS[48:58] = False
_powers: dict[str, np.ndarray] = {}


def settle(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it as read from there.

    Later steps then read files that every executor reaches, instead of
    recomputing the rows or depending on an executor's own disk.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def prepare(df: DataFrame) -> DataFrame:
    """Make sure that executors can import this package, and return ``df``."""
    ship_package(df.sparkSession)
    return df


def widened(df: DataFrame, columns: dict[str, str]) -> StructType:
    """The schema of ``df`` followed by ``columns``, names with their SQL types."""
    ddl = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return StructType(df.schema.fields + StructType.fromDDL(ddl).fields)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < max(n, 1):
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal spans have equal hashes wherever they lie."""
    _, down = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    spans = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), spans


def document_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of whole rows: (first row, row after the last, bytes, offsets from 0)."""
    data, offsets = string_buffers(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a block of documents: their hashes, byte spans and bounds by document.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to document i.  ``separators``
    marks the byte values that end a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> None:
        solid = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.ones(len(data), bool)
        before[1:] = ~solid[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = ~solid[1:]
        self.starts = np.flatnonzero(solid & (before | cut[:-1]))
        self.ends = np.flatnonzero(solid & (after | cut[1:])) + 1
        self.prefix = prefix_hashes(_LOWER[data])
        self.hashes = span_hashes(self.prefix, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def runs(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` words, also of runs that cross documents."""
        h = self.hashes
        if len(h) < length:
            return h[:0]
        out = h[:len(h) - length + 1].copy()
        for j in range(1, length):
            out = out * np.uint64(_BASE) + h[j:len(h) - length + 1 + j]
        return mix(out)

    def shingle_sets(self, length: int) -> list[np.ndarray]:
        """The sorted distinct shingles of each document.

        A document with fewer words than ``length`` has its whole sequence as
        its one shingle; one without words has none.
        """
        runs, out = self.runs(length), []
        for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            if b - a >= length:
                out.append(np.unique(runs[a:b - length + 1]))
            elif b > a:
                whole = int(b - a)
                for h in self.hashes[a:b].tolist():
                    whole = (whole * _BASE + h + 1) % (1 << 64)
                out.append(mix(np.array([whole], np.uint64)))
            else:
                out.append(self.hashes[:0])
        return out
