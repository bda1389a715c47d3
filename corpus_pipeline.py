"""Prepare the ``documents`` table for training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages
that repeat keep their first copy, documents with benchmark items go, and what is
left is encoded.  ``run`` applies all stages; each one's result is written to the
cluster's shared folder and read again as the next one's input, so a lost
executor never costs more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import without_benchmark
from loglens.llm.near_duplicates import without_near_duplicates
from loglens.llm.pieces import PieceModel, encode_documents, model_path
from loglens.llm.repeated_text import REPORT_COLUMNS, remove_repeats
from loglens.llm.text_blocks import settle, unused_name
from loglens.llm.toxicity import without_toxic
from loglens.sources.tables import read_table

#: Bytes from which a repeated passage counts; some 50 words have more.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, doesn't reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels", spread=False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % alike."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    # Columns that the search would overwrite step aside for it.
    aside = {c: unused_name(docs, f"{c}_kept") for c in docs.columns if c.lower() in REPORT_COLUMNS}
    left = remove_repeats(docs.withColumnsRenamed(aside), PASSAGE_BYTES, keep_first=True)
    left = left.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark", spread=False))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids, checked by decoding them."""
    return encode_documents(docs, PieceModel.load(model_path()), verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark", drop_benchmark),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents", spread=False)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
