"""The whole preparation on plain tables and on odd ones."""

import pytest

import corpus_pipeline
from loglens.llm.near_duplicates import near_duplicates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_take_effect(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = corpus_pipeline.run(spark, data_dir)
    assert left.columns == [*docs.columns, "piece_ids", "n_pieces", "round_trip"]
    rows = left.collect()
    assert 0.3 * docs.count() < len(rows) < docs.count()
    assert all(r.round_trip for r in rows)
    toxic = {r.doc_id for r in spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 1").collect()}
    # Some fifty toxic examples in four languages don't teach every insult.
    assert len(toxic & {r.doc_id for r in rows}) <= 0.5 * len(toxic)
    items = [r.text for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect() if r.text]
    assert not [r.doc_id for r in rows if any(i in (r.text or "") for i in items)]
    groups = near_duplicates(left.drop("piece_ids")).where("n_shingles > 0").groupBy("component_id").count().where("count > 1")
    assert groups.count() <= 0.01 * len(rows)


def test_columns_named_like_the_repeat_report_stay(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{passage} one", 1, 77, "x"), (2, f"two {passage}", 1, 78, None), (3, None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_bytes long, Kept_sha256 string")
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.n_bytes, r.Kept_sha256) for r in left.collect()) == [(1, 77, "x"), (2, 78, None), (3, None, "y")]
    assert left.where("doc_id = 2").first().text.strip() == "two"
