"""Bit planes against plain products, and clusters against a direct version."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import vector_clusters as vc


def test_planes_keep_numbers_and_products():
    rng = np.random.default_rng(1)
    numbers = np.concatenate([rng.integers(-(1 << b), 1 << b, (9, 64)) for b in (0, 1, 4, 10, 20, 26)] + [np.zeros((2, 64), int), -np.ones((2, 64), int)])
    planes = vc.spread_planes(*vc.to_planes(numbers))
    assert (vc.to_numbers(planes) == numbers).all()
    for other in numbers[::7]:
        assert (vc.dot_products(planes, vc.to_planes(other[None])[0]) == numbers @ other).all()


def direct(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        out = []
        for _, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        groups = {}
        for (_, v), (c, _) in zip(kept, assign()):
            groups.setdefault(c, []).append(v)
        for c, members in groups.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, c, d, centroids[c]) for (i, _), (c, d) in zip(kept, assign()))


def vectors():
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    near = lambda m: [float(np.float32(x + rng.gauss(0, .2))) for x in m]
    rows = [(i, near(rng.choice(middles))) for i in range(300)]
    rows += [(300 + i, middles[0]) for i in range(40)]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] * 64]
    return rows + [(400 + i, v) for i, v in enumerate(bad)] + [(500, [90.0] * 64), (501, [0.0] * 64)]


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 1)])
def test_clusters_equal_direct_version(spark, k, rounds):
    rows = vectors()
    table = spark.createDataFrame([(i, v, "x", -1) for i, v in rows], "vec_id long, embedding array<double>, planes string, cluster int")
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = vc.cluster_vectors(table, order, k, rounds).collect()
    wanted = direct(rows, k, rounds)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == wanted
    assert {r.inertia for r in found} == {sum(d for _, _, d, _ in wanted)} and {r.planes for r in found} == {"x"}
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d, _ in wanted if c == r.cluster)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    order = F.col("vec_id")
    assert vc.cluster_vectors(spark.createDataFrame([], schema), order).count() == 0
    assert vc.cluster_vectors(spark.createDataFrame([(1, None)], schema), order).count() == 0
    same = vc.cluster_vectors(spark.createDataFrame([(None, [0.25] * 64)] * 12, schema), order).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in same] == [(0, 0, 0)] * 12
    with pytest.raises(Exception, match="fit 64 bits"):
        vc.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], schema), order).count()
