"""Property graphs as two DataFrames: vertices (id, label) and edges (src, dst, relation).

The static school graph and the per-window client traffic graphs are both
handled as plain tables, so every graph step is a Spark join or aggregate and
nothing is gathered on one machine.  Joins against the vertex table are left
to adaptive execution, which broadcasts the vertex side only when its measured
size is under the broadcast threshold and splits skewed edge partitions (a
popular destination) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE, sliding_window, flatten_window


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate datasets by column name, keeping every row and duplicate."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def build_graph(vertex_frames: Sequence[DataFrame], edges: DataFrame,
                id_col: str = "vertex_id", label_col: str = "label",
                src_col: str = "src_id", dst_col: str = "dst_id") -> tuple[DataFrame, DataFrame]:
    """One vertex per id found in any vertex table or as an edge endpoint.

    A vertex takes one of its non-null labels (the smallest, so the choice is
    repeatable); an id with no label, or seen only in edges, has a null label.
    Edges are returned unchanged, parallel edges included.
    """
    listed = [v.select(F.col(id_col).alias("vertex_id"), F.col(label_col).alias("label"))
              for v in vertex_frames]
    endpoints = edges.select(F.explode(F.array(src_col, dst_col)).alias("vertex_id"),
                             F.lit(None).cast("string").alias("label"))
    vertices = (union_all([*listed, endpoints]).where(F.col("vertex_id").isNotNull())
                .groupBy("vertex_id").agg(F.min("label").alias("label")))
    return vertices, edges


def vertex_labels(vertex_frames: Sequence[DataFrame], id_col: str = "vertex_id",
                  label_col: str = "label") -> DataFrame:
    """One row per listed vertex id with its smallest non-null label.

    For looking up labels this is enough: an id seen only as an edge endpoint
    has a null label, which a left join against this table gives as well, so
    the edges need not be read to build it.
    """
    listed = [v.select(F.col(id_col).alias("vertex_id"), F.col(label_col).alias("label"))
              for v in vertex_frames]
    return (union_all(listed).where(F.col("vertex_id").isNotNull())
            .groupBy("vertex_id").agg(F.min("label").alias("label")))


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: n_vertices and n_edges."""
    n_vertices = vertices.agg(F.count(F.lit(1))).scalar()
    return edges.agg(F.count(F.lit(1)).alias("n_edges")).select(
        n_vertices.alias("n_vertices"), "n_edges")


def triplets(vertices: DataFrame, edges: DataFrame, src_col: str = "src_id",
             dst_col: str = "dst_id", relation_col: str = "relation") -> DataFrame:
    """Each edge with both endpoint labels: src, src_label, relation, dst, dst_label.

    ``vertices`` may be the full vertex table or just :func:`vertex_labels`;
    endpoints without a labelled vertex row get a null label either way.
    """
    src_v = vertices.select(F.col("vertex_id").alias("src"), F.col("label").alias("src_label"))
    dst_v = vertices.select(F.col("vertex_id").alias("dst"), F.col("label").alias("dst_label"))
    e = edges.select(F.col(src_col).alias("src"), F.col(relation_col).alias("relation"),
                     F.col(dst_col).alias("dst"))
    return (e.join(src_v, "src", "left").join(dst_v, "dst", "left")
            .select("src", "src_label", "relation", "dst", "dst_label"))


def in_neighbors(triplet_rows: DataFrame, label: str) -> DataFrame:
    """Triplets whose destination label equals ``label`` ignoring case; null never matches."""
    return triplet_rows.where(F.lower(F.col("dst_label")) == F.lower(F.lit(label)))


def degrees(vertices: DataFrame, edges: DataFrame, src_col: str = "src_id",
            dst_col: str = "dst_id") -> DataFrame:
    """In- and out-degree of every vertex, counting repeated edges; 0 when none."""
    ins = edges.groupBy(F.col(dst_col).alias("vertex_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = edges.groupBy(F.col(src_col).alias("vertex_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (vertices.select("vertex_id").join(ins, "vertex_id", "left").join(outs, "vertex_id", "left")
            .select("vertex_id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def window_log_graph(records: DataFrame, time_col: str = "arrival_ts",
                     length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Each window's traffic graph as labelled edges from an IP hub to four leaves per record.

    One row per window, record and leaf: window_start, window_end, line_id,
    src_label 'IP=<ip>', relation and dst_label.  Leaves are never shared,
    so equal records keep separate leaves; hubs are shared by address.
    """
    leaves = F.array(
        F.struct(F.lit("Request").alias("relation"), F.concat(F.lit("Request="), "request").alias("dst_label")),
        F.struct(F.lit("date").alias("relation"), F.concat(F.lit("Date="), "date").alias("dst_label")),
        F.struct(F.lit("methodType").alias("relation"), F.concat(F.lit("Method="), "method").alias("dst_label")),
        F.struct(F.lit("responseCode").alias("relation"),
                 F.concat(F.lit("ResponseCode="), "resp_code").alias("dst_label")),
    )
    rows = records.select(sliding_window(time_col, length, slide), "line_id",
                          F.concat(F.lit("IP="), "ip").alias("src_label"),
                          F.inline(leaves))
    return flatten_window(rows)


def window_graph_summary(records: DataFrame, time_col: str = "arrival_ts",
                         length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window: n_vertices = D + 4N, n_edges = 4N and n_ips = D.

    N is the window's record count and D its distinct addresses.  Addresses are
    first reduced per (window, ip), so the count of distinct hubs is a second
    small aggregate rather than a set held per window.
    """
    per_ip = (records.groupBy(sliding_window(time_col, length, slide), "ip")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_window = per_ip.groupBy("window").agg(F.count(F.lit(1)).alias("n_ips"),
                                              F.sum("_n").alias("_records"))
    out = per_window.select(
        "window", (F.col("n_ips") + 4 * F.col("_records")).alias("n_vertices"),
        (4 * F.col("_records")).alias("n_edges"), "n_ips")
    return flatten_window(out)


def triangle_counts(vertices: DataFrame, edges: DataFrame, src_col: str = "src_id",
                    dst_col: str = "dst_id") -> DataFrame:
    """The number of triangles through every vertex, whatever the direction of edges: vertex_id, n.

    Each pair of neighbours is kept once, from the vertex with fewer neighbours
    to the one with more.  Open paths start at their weakest vertex, which has at most as many such edges
    as the square root of twice their number, so a hub never pairs up its neighbours.
    """
    pairs = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")).distinct()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("vertex_id")).groupBy("vertex_id").agg(F.count(F.lit(1)).alias("d"))
    ranked = (pairs.join(degree.select(F.col("vertex_id").alias("a"), F.struct("d", "vertex_id").alias("ra")), "a")
              .join(degree.select(F.col("vertex_id").alias("b"), F.struct("d", "vertex_id").alias("rb")), "b"))
    upward = ranked.select(F.least("ra", "rb").alias("low"), F.greatest("ra", "rb").alias("high"))
    paths = upward.join(upward.select("low", F.col("high").alias("third")), "low").where(F.col("high") < F.col("third"))
    closed = paths.join(upward.select(F.col("low").alias("high"), F.col("high").alias("third")), ["high", "third"], "left_semi")
    counts = (closed.select(F.explode(F.array("low.vertex_id", "high.vertex_id", "third.vertex_id")).alias("vertex_id"))
              .groupBy("vertex_id").agg(F.count(F.lit(1)).alias("n")))
    return vertices.select("vertex_id").join(counts, "vertex_id", "left").select("vertex_id", F.coalesce("n", F.lit(0)).alias("n"))


def shared_sources(edges: DataFrame, src_col: str = "src_id", dst_col: str = "dst_id") -> DataFrame:
    """How many sources each two destinations have in common: a, b (a < b) and n.

    Sources with the same destinations are counted first, so however many take
    the same few, their pairs are made once.
    """
    sets = edges.groupBy(src_col).agg(F.sort_array(F.collect_set(dst_col)).alias("of")).groupBy("of").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("of", "n", F.posexplode("of").alias("at", "a"))
    pairs = firsts.select("a", "n", F.explode(F.slice("of", F.col("at") + 2, F.size("of"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))
