"""Mix sources to target weights: how often each document is repeated in a training set.

Capped water-filling gives every source words in proportion to its weight, but
never more than a set number of repetitions; what a full source can't take goes
to the others by their weights, until none is above its limit.  A source's
documents are then repeated whole as often as its target allows, and a seeded
part of them once more.

All steps are built-in functions.  Sizes are summed per source and hash range
before they move, so a source that holds most rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.text_blocks import settle
from loglens.sources.tables import read_table

#: A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are sampled in this many hash ranges; only one of them is sorted.
RANGE_BITS = 12


def count_words(text: str) -> Column:
    """The number of words in column ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, their positions from 0 by code point of ``name``, null last.

    Names are sorted in ranges, and each range starts after the rows of those before it.
    """
    order = F.col("name").asc_nulls_last()
    ranges = settle(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "mix-sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return ranges.join(starts, "part").withColumn("place", F.col("first") + inside - 1).drop("part", "first")


def fill_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                 most_repeats: float = 2) -> DataFrame:
    """The words that each source gives to the mix: ``name``, ``source_size`` and ``target``.

    ``sources`` has one row per ``name`` with its ``source_size`` in words.  The
    ``weights`` go to the names by code point, null last, and start again when
    they are used up.  Targets sum to ``share`` times all words, or to less where every source is
    at its limit of ``most_repeats`` times its size.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double")
    rows = settle(_numbered(sources).select("name", "source_size", weight.alias("weight"),
                                            (F.col("source_size") * most_repeats).alias("limit")), "mix-weights")
    words, free = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    goal, level, full = (words or 0) * share, 0.0, -1
    left = goal
    while free:
        level = left / free
        at_limit = F.col("weight") * level >= F.col("limit")
        count, taken, free = rows.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))),
                                      F.sum(F.when(~at_limit, F.col("weight")))).first()
        if count == full:
            break
        full, left = count, goal - (taken or 0)
    return rows.select("name", "source_size", F.least("limit", F.when(F.lit(bool(free)), F.col("weight") * level).otherwise(F.col("limit"))).alias("target"))


def mix_sources(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_repeats: float = 2, seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, their source's ``target``, and ``taken``, the words that the mix takes of each.

    ``rows`` needs ``doc_id``, ``source`` and ``size`` in words (null: 0); other
    columns stay, but for ones named like the new columns.  All are written
    once, so leave out what isn't needed.  ``taken`` sums to the rounded target of the
    source: its documents are taken whole as often as they all fit, then once more in an order set by
    ``seed`` and ``doc_id``; the last of these is taken in part.  Null is a source
    of its own, repeated rows each count, and an empty table gives no rows.
    """
    new = ("source_size", "target", "taken")
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = settle(rows.select(F.struct(*[c for c in rows.columns if c.lower() not in new]).alias("row"), F.col("source").alias("of"),
                               F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("words"), key.alias("key"),
                               F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range")), "mix-rows")
    ranges = settle(keyed.groupBy(F.col("of").alias("name"), F.col("range").alias("part")).agg(F.sum("words").alias("held")), "mix-ranges")
    targets = fill_targets(ranges.groupBy("name").agg(F.sum("held").alias("source_size")), weights, share, most_repeats)
    goal, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    targets = targets.select(F.col("name").alias("source_name"), "source_size", "target",
                             F.floor(goal / size).alias("whole"), (goal % size).alias("rest"))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("rest_before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    plan = settle(ranges.join(targets, F.col("name").eqNullSafe(F.col("source_name"))).select(
        "name", "part", "held", "source_size", "target", "whole", (F.col("rest") - F.col("rest_before")).alias("rest")), "mix-plan")

    found = keyed.join(plan, F.col("of").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
    divided = (F.col("rest") > 0) & (F.col("rest") < F.col("held"))
    running = Window.partitionBy("of", "range").orderBy("key", "row.doc_id", "words").rowsBetween(Window.unboundedPreceding, -1)
    last = found.where(divided).withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(running), F.lit(0)))
    once_more = F.greatest(F.lit(0), F.least("words", "rest"))
    return found.where(~divided).unionByName(last).select(
        "row.*", "source_size", "target", (F.col("whole") * F.col("words") + once_more).alias("taken"))


def repeat_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: each text of :func:`mix_sources` as often as it is taken.

    ``mixed`` must have kept ``text``.  A document that is taken in part ends with
    its first words, joined by single spaces.  ``copy`` numbers the repetitions from 1.
    """
    copies = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    return copies.withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of half as many words again takes of each document, in at most two repetitions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
