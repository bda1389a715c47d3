"""Batch queries over the school property graph (subjects, school_vertices, school_edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import graph
from loglens.operators.graph_algorithms import connected_components, pagerank
from loglens.sources.tables import read_table


def school_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the school graph."""
    return graph.build_graph(
        [read_table(spark, data_dir, "subjects"), read_table(spark, data_dir, "school_vertices")],
        read_table(spark, data_dir, "school_edges"))


_VERTEX_IDS_SQL = (
    "SELECT vertex_id FROM subjects UNION ALL SELECT vertex_id FROM school_vertices UNION ALL "
    "SELECT src_id FROM school_edges UNION ALL SELECT dst_id FROM school_edges"
)

# Vertices with their smallest non-null label.
_VERTICES_SQL = (
    "SELECT vertex_id, min(label) AS label FROM ("
    "SELECT vertex_id, label FROM subjects UNION ALL SELECT vertex_id, label FROM school_vertices "
    "UNION ALL SELECT src_id, NULL FROM school_edges UNION ALL SELECT dst_id, NULL FROM school_edges"
    ") WHERE vertex_id IS NOT NULL GROUP BY vertex_id"
)


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table: one row per vertex id with one of its labels."""
    vertices, _edges = school_graph(spark, data_dir)
    return vertices


GRAPH_BUILD_SQL = _VERTICES_SQL


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of the graph: every school_edges row unchanged."""
    _vertices, edges = school_graph(spark, data_dir)
    return edges


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts."""
    return graph.graph_size(*school_graph(spark, data_dir))


GRAPH_SIZE_SQL = (
    f"SELECT (SELECT count(DISTINCT vertex_id) FROM ({_VERTEX_IDS_SQL}))::BIGINT AS n_vertices, "
    "(SELECT count(*) FROM school_edges)::BIGINT AS n_edges"
)


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both endpoint labels."""
    labels = graph.vertex_labels([read_table(spark, data_dir, "subjects"),
                                  read_table(spark, data_dir, "school_vertices")])
    return graph.triplets(labels, read_table(spark, data_dir, "school_edges"))


GRAPH_TRIPLETS_SQL = (
    f"WITH v AS ({_VERTICES_SQL}) SELECT e.src_id AS src, s.label AS src_label, e.relation, "
    "e.dst_id AS dst, d.label AS dst_label FROM school_edges e "
    "LEFT JOIN v s ON s.vertex_id = e.src_id LEFT JOIN v d ON d.vertex_id = e.dst_id"
)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and person vertex rows concatenated, duplicates kept."""
    return graph.union_all([read_table(spark, data_dir, "subjects").select("vertex_id", "label"),
                            read_table(spark, data_dir, "school_vertices").select("vertex_id", "label")])


UNION_ALL_SQL = "SELECT vertex_id, label FROM subjects UNION ALL SELECT vertex_id, label FROM school_vertices"


def school_graph_job(spark: SparkSession, data_dir: str, subject: str = "Math") -> DataFrame:
    """Edges into the vertex labelled ``subject``, ignoring case (the static graph job's answer)."""
    return graph.in_neighbors(graph_triplets(spark, data_dir), subject)


SCHOOL_GRAPH_JOB_SQL = f"SELECT * FROM ({GRAPH_TRIPLETS_SQL}) WHERE lower(dst_label) = 'math'"


def school_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every vertex."""
    return graph.degrees(*school_graph(spark, data_dir))


SCHOOL_GRAPH_DEGREES_SQL = (
    f"WITH v AS (SELECT DISTINCT vertex_id FROM ({_VERTEX_IDS_SQL}) WHERE vertex_id IS NOT NULL) "
    "SELECT v.vertex_id, (SELECT count(*) FROM school_edges e WHERE e.dst_id = v.vertex_id)::BIGINT AS in_degree, "
    "(SELECT count(*) FROM school_edges e WHERE e.src_id = v.vertex_id)::BIGINT AS out_degree FROM v"
)


def school_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, each named by its smallest vertex id."""
    return connected_components(*school_graph(spark, data_dir))


SCHOOL_GRAPH_COMPONENTS_SQL = (
    f"WITH RECURSIVE v AS (SELECT DISTINCT vertex_id FROM ({_VERTEX_IDS_SQL}) WHERE vertex_id IS NOT NULL), "
    "e AS (SELECT src_id AS a, dst_id AS b FROM school_edges UNION SELECT dst_id, src_id FROM school_edges), "
    "r(vertex_id, reach) AS (SELECT vertex_id, vertex_id FROM v UNION "
    "SELECT r.vertex_id, e.b FROM r JOIN e ON e.a = r.reach) "
    "SELECT vertex_id, min(reach) AS component FROM r GROUP BY vertex_id"
)


def school_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex (damping 0.85), summing to 1."""
    return pagerank(*school_graph(spark, data_dir))


def graph_in_neighbors(spark: SparkSession, data_dir: str, label: str = "Math") -> DataFrame:
    """Edges whose destination label equals ``label`` ignoring case."""
    return graph.in_neighbors(graph_triplets(spark, data_dir), label)


GRAPH_IN_NEIGHBORS_SQL = SCHOOL_GRAPH_JOB_SQL


def school_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every vertex of the school graph."""
    return graph.triangle_counts(*school_graph(spark, data_dir))


SCHOOL_GRAPH_TRIANGLES_SQL = (
    "WITH p AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM school_edges WHERE src_id <> dst_id), "
    "t AS (SELECT x.a, x.b, y.b AS c FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b), "
    "m AS (SELECT unnest([a, b, c]) AS vertex_id FROM t), "
    f"v AS (SELECT DISTINCT vertex_id FROM ({_VERTEX_IDS_SQL}) WHERE vertex_id IS NOT NULL) "
    "SELECT v.vertex_id, count(m.vertex_id)::BIGINT AS n FROM v LEFT JOIN m USING (vertex_id) GROUP BY 1"
)


def subject_enrolment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students that each two subjects share, for timetables."""
    subjects = read_table(spark, data_dir, "subjects").select("vertex_id", "label")
    enrolled = read_table(spark, data_dir, "school_edges").where(F.lower("relation") == "enrolled")
    taken = enrolled.join(subjects, enrolled["dst_id"] == subjects["vertex_id"], "left_semi")
    pairs = graph.shared_sources(taken)
    for side in ("a", "b"):
        pairs = pairs.join(subjects.select(F.col("vertex_id").alias(side), F.col("label").alias(f"label_{side}")), side)
    return pairs.select(F.col("a").alias("subject_a"), F.col("b").alias("subject_b"), "label_a", "label_b", "n")


SUBJECT_ENROLMENT_OVERLAP_SQL = (
    "WITH e AS (SELECT DISTINCT src_id, vertex_id, label FROM school_edges JOIN subjects ON dst_id = vertex_id WHERE lower(relation) = 'enrolled') "
    "SELECT a.vertex_id AS subject_a, b.vertex_id AS subject_b, a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS n "
    "FROM e a JOIN e b ON a.src_id = b.src_id AND a.vertex_id < b.vertex_id GROUP BY ALL"
)
