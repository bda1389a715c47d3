"""Shards of bounded size by extendible hashing.

A directory indexed by the first bits of each document's hash names its shard.
Only a bucket that is larger than the limit splits, on one more bit, until every
shard fits; the others keep their shorter prefix.  All steps are aggregates and
joins of hashes and sizes; texts never move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import settle
from loglens.sources.tables import read_table

MOST_BITS = 62
_KEY = "xxhash64(doc_id, text)"


def _prefix(bits: str, key: str = "key"):
    """The first ``bits`` bits of a hash; a shift by 64 would change nothing, so no bits are a case of their own."""
    return F.expr(f"CASE WHEN {bits} = 0 THEN 0L ELSE shiftrightunsigned({key}, 64 - {bits}) END")


def shard_directory(docs: DataFrame, most_bytes: int) -> DataFrame:
    """The shards of ``docs``: ``start`` (the ``first_bits`` that the directory
    began with), ``prefix`` of ``bits`` bits, and ``shard_bytes``.

    A shard exceeds ``most_bytes`` only where one row, or rows that repeat both
    id and text, are larger by themselves.
    """
    sizes = settle(docs.select(F.expr(_KEY).alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
                   .groupBy("key").agg(F.sum("size").alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    first = min(MOST_BITS, max(0, int(math.log2(max(1.0, total / most_bytes)))))
    rows, out = sizes, None
    for bits in range(first, MOST_BITS + 1):
        buckets = settle(rows.groupBy(_prefix(str(first)).alias("start"), _prefix(str(bits)).alias("prefix")).agg(
            F.sum("size").alias("shard_bytes"), F.count("*").alias("n")).withColumns({"bits": F.lit(bits), "first_bits": F.lit(first)}), "buckets")
        large = (F.col("shard_bytes") > most_bytes) & (F.col("n") > 1) & (F.col("bits") < MOST_BITS)
        done = buckets.where(~large).drop("n")
        out = done if out is None else out.unionByName(done)
        large = buckets.where(large).select(F.col("prefix").alias("open"))
        if large.isEmpty():
            break
        rows = rows.join(large, _prefix(str(bits)) == F.col("open"), "left_semi")
    return settle(out, "directory")


def assign_shards(docs: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id``, ``shard`` (the first bits of its hashes), ``n_bytes`` and ``shard_bytes`` of each row.

    Null texts have no bytes.  Rows that repeat id and text share a shard.
    """
    directory = shard_directory(docs, most_bytes)
    # The number of bits that all entries share is the one that the directory began with.
    first = directory.select(F.max("first_bits")).first()[0] or 0
    rows = docs.select("doc_id", F.expr(_KEY).alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    found = rows.withColumn("start", _prefix(str(first))).join(directory, "start").where(_prefix("bits") == F.col("prefix"))
    name = F.when(F.col("bits") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), bits)"))
    return found.select("doc_id", name.alias("shard"), "n_bytes", "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, in shards of at most 4 MiB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"), 4 << 20)
