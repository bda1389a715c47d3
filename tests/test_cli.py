"""The command-line entry points run a job end to end."""

from loglens import cli


def test_school_graph_command(spark, small_dir, tmp_path):
    out = str(tmp_path / "school")
    cli.main(["school-graph", "--input", small_dir, "--output", out, "--show", "0"])
    size = spark.read.parquet(f"{out}/size").first()
    edges = spark.read.parquet(f"{small_dir}/school_edges.parquet").count()
    assert size.n_edges == edges and size.n_vertices > 0
    rows = spark.read.parquet(f"{out}/in_neighbors").collect()
    assert rows and all(r.dst_label.lower() == "math" for r in rows)


def test_streaming_command_resumes(spark, small_dir, tmp_path):
    landing = str(tmp_path / "in")
    spark.read.parquet(f"{small_dir}/access_lines.parquet").write.parquet(landing)
    args = ["method-totals", "--input", landing, "--output", str(tmp_path / "out"),
            "--checkpoint", str(tmp_path / "ckpt"), "--show", "0"]
    cli.main(args)
    cli.main(args)
    from loglens.streaming.changelog import ChangeLog
    totals = {r.method: r.n for r in ChangeLog(str(tmp_path / "out" / "method_totals")).latest(
        spark, ["method"], ["n"]).collect()}
    from loglens.plans.logs import records
    from collections import Counter
    assert totals == dict(Counter(r.method for r in records(spark, small_dir).collect()))
