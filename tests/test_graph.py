"""Graph building and algorithms on the school fixture, against brute force."""

import numpy as np

from loglens.operators import graph
from loglens.operators.graph_algorithms import connected_components, pagerank

# Made up for these tests: two subjects with several edges, one with a single edge, and a person without a name.
SUBJECTS = [(1, "Optics"), (2, "Poetry"), (3, "Botany")]
PEOPLE = [(11, "Iva"), (12, None), (13, "Tomek"), (14, "Noor"), (15, "Sefa")]
EDGES = [(11, 2, "teaches"), (12, 1, "teaches"), (13, 2, "Enrolled"), (14, 2, "enrolled"), (15, 3, "Enrolled"), (15, 1, "Enrolled")]


def _graph(spark, extra_vertices=(), extra_edges=()):
    s = spark.createDataFrame(SUBJECTS, "vertex_id bigint, label string")
    p = spark.createDataFrame(PEOPLE + list(extra_vertices), "vertex_id bigint, label string")
    e = spark.createDataFrame(EDGES + list(extra_edges), "src_id bigint, dst_id bigint, relation string")
    return graph.build_graph([s, p], e)


def test_size_and_neighbours_by_label(spark):
    v, e = _graph(spark)
    assert graph.graph_size(v, e).first().asDict() == {"n_vertices": 8, "n_edges": 6}
    got = sorted((r.src_label, r.relation) for r in graph.in_neighbors(graph.triplets(v, e), "pOETRY").collect())
    assert got == [("Iva", "teaches"), ("Noor", "enrolled"), ("Tomek", "Enrolled")]


def test_unknown_endpoints_and_parallel_edges(spark):
    v, e = _graph(spark, extra_vertices=[(2, "Poetry")], extra_edges=[(13, 2, "Enrolled"), (99, 2, None)])
    assert graph.graph_size(v, e).first().asDict() == {"n_vertices": 9, "n_edges": 8}
    labels = {r.vertex_id: r.label for r in v.collect()}
    assert labels[99] is None and labels[2] == "Poetry"
    degrees = {r.vertex_id: (r.in_degree, r.out_degree) for r in graph.degrees(v, e).collect()}
    assert degrees[2] == (5, 0) and degrees[99] == (0, 1) and degrees[13] == (0, 2)


def test_components_match_brute_force(spark):
    extra = [(20, 21, "mentors"), (21, 22, "mentors"), (30, 30, "mentors")]
    v, e = _graph(spark, extra_vertices=[(40, "alone")], extra_edges=extra)
    got = {r.vertex_id: r.component for r in connected_components(v, e).collect()}
    ids = sorted(got)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in EDGES + extra:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: find(i) for i in ids}


def test_pagerank_matches_power_iteration(spark):
    extra = [(13, 14, "mentors"), (13, 14, "mentors"), (2, 15, "mentors")]
    v, e = _graph(spark, extra_edges=extra)
    got = {r.vertex_id: r.rank for r in pagerank(v, e).collect()}
    ids = sorted(got)
    idx = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    edges = [(a, b) for a, b, _ in EDGES + extra]
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            new[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in ids) < 1e-9


def test_components_on_long_chain_and_hub(spark):
    import random
    rng = random.Random(3)
    ids = list(range(100, 160))
    rng.shuffle(ids)
    chain = [(ids[i], ids[i + 1], "mentors") for i in range(len(ids) - 1)]
    hub = [(500, 500 + k, "mentors") for k in range(1, 30)] + [(530, 501, "mentors")]
    edges = chain + hub
    v = spark.createDataFrame([(i,) for i in sorted({x for e in edges for x in e[:2]} | {999})], "vertex_id bigint")
    e = spark.createDataFrame(edges, "src_id bigint, dst_id bigint, relation string")
    got = {r.vertex_id: r.component for r in connected_components(v, e).collect()}
    assert all(got[i] == 100 for i in ids)
    assert all(got[500 + k] == 500 for k in range(0, 31))
    assert got[999] == 999
