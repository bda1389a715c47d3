"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each phrase is the longest one seen
before in this text plus one more symbol.  Texts that would compress well
together share phrases, so the minimum hashes of their phrase sets agree in about
the share of phrases that they have in common.  Symbols are words; a run of more
than ``WORD_BYTES`` bytes without white space gives its characters instead.  That
depends on the run alone, so texts share symbols wherever they share passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import Words, mix, prepare, span_hashes
from loglens.sources.tables import read_table

MINIMA = 64
WORD_BYTES = 40
_MULTIPLIERS = mix(np.arange(101, 101 + MINIMA, dtype=np.uint64)) | np.uint64(1)
_STEP, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def phrases(symbols: list[int]) -> set[int]:
    """Hashes of the dictionary phrases of a sequence; a phrase's hash depends on its symbols alone."""
    seen: set[int] = set()
    phrase = 0
    for symbol in symbols:
        longer = (phrase * _STEP + symbol + 1) & _MASK
        if longer in seen:
            phrase = longer
        else:
            seen.add(longer)
            phrase = 0
    return seen


def symbols_of(text: str) -> np.ndarray:
    """Hashes of the text's words, and of the characters of its long runs without white space."""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = Words(raw, np.array([0, len(raw)]))
    long = words.ends - words.starts > WORD_BYTES
    if not long.any():
        return words.hashes
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[words.starts[long]] = 1
    inside[words.ends[long]] -= 1
    # A character begins at each byte that doesn't continue one.
    begins = np.flatnonzero((np.cumsum(inside[:-1]) > 0) & (raw & 0xC0 != 0x80))
    starts = np.sort(np.concatenate([words.starts[~long], begins]))
    limits = np.sort(np.concatenate([words.ends, begins]))
    return span_hashes(words.prefix, starts, limits[np.searchsorted(limits, starts, "right")])


def signature(text: str) -> np.ndarray:
    """Minimum hashes of the text's phrases, 16 bits each; all ones for an empty text."""
    symbols = symbols_of(text)
    if not len(symbols):
        return np.full(MINIMA, 0xFFFF, np.uint16)
    own = mix(np.fromiter(phrases(symbols.tolist()), np.uint64))
    return ((own * _MULTIPLIERS[:, None]).min(1) >> np.uint64(16)).astype(np.uint16)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by block: each document against its edited text and the next one."""
    held = None
    for batch in batches:
        out = []
        for block, tail, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("block", "tail", "doc_id", "text"))):
            text = text or ""
            sign = signature(text)
            if held and held[0] == block:
                _, own_id, own, own_sign = held
                cut = len(own) // 4
                edited = own[:len(own) - cut] + text[:cut]
                edited_sign = signature(edited) if cut else own_sign
                out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_sign.tobytes().hex(),
                            edited_sign.tobytes().hex(), float((own_sign == edited_sign).mean()), float((own_sign == sign).mean())))
            held = None if tail else (block, doc_id, text, sign)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out)) or [[]] * 7, types)],
                                         ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _range_of_id(docs: DataFrame, count: int) -> Column:
    """The number of the range that a ``doc_id`` lies in, of about ``count`` with as many rows each; 0 for null."""
    bounds = docs.agg(F.percentile_approx("doc_id", [i / count for i in range(count)])).first()[0] or []
    starts = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<long>")
    return F.size(F.filter(starts, lambda start: start <= F.col("doc_id")))


def fingerprints(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every document, a copy with its last quarter replaced, and compare.

    The replacement is the beginning of the next document by ``doc_id``; after
    the last comes the first.  Returns a row per document: ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints in hexadecimal, and
    ``near_edited`` and ``near_next``, the likeness (0 to 1) to the edited text
    and to the next document.

    Ids are cut into ``blocks`` ranges of about as many documents each (as many ranges as
    shuffle partitions by default), and each range also gets the first document of the
    next, so one shuffle brings all neighbours together.  Null texts count as
    empty.  Rows with one id are ordered by a hash of their text; a null id
    comes before all others.
    """
    count = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prepare(docs).select("doc_id", "text", _range_of_id(docs, count).cast("long").alias("block"), F.xxhash64("text").alias("tie"))
    firsts = sorted(rows.groupBy("block").agg(F.min(F.struct("doc_id", "tie")).alias("first")).collect())
    before = docs.sparkSession.createDataFrame(
        [(r["first"].doc_id, r["first"].tie, firsts[i - 1].block) for i, r in enumerate(firsts)], "first_id long, first_tie long, before long")
    # As many rows as blocks.
    marked = rows.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie")), "left")
    own = F.struct(F.col("block"), F.lit(False).alias("tail"))
    also = F.struct(F.col("before").alias("block"), F.lit(True).alias("tail"))
    dealt = marked.select("doc_id", "text", "tie", F.explode(
        F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))).alias("at"))
    return (dealt.select("at.block", "at.tail", "doc_id", "tie", "text").repartition("block")
            .sortWithinPartitions("block", "tail", "doc_id", "tie").drop("tie")
            .mapInArrow(_compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with its edited text and the next document."""
    return fingerprints(read_table(spark, data_dir, "documents", spread=False))
