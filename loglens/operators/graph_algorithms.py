"""Iterative graph algorithms on vertex and edge DataFrames.

Each round is one join and one aggregate over the edge table.  Every round's
result is written as a checkpoint to the session's checkpoint folder, which
keeps the plan from growing with the rounds and lets a job that loses an
executor continue from the last written round instead of recomputing all.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import shared_dir


def connected_components(vertices: DataFrame, edges: DataFrame, src_col: str = "src_id",
                         dst_col: str = "dst_id", max_rounds: int = 200) -> DataFrame:
    """Weakly connected components: each vertex gets the smallest id of its component.

    Uses the Large-Star / Small-Star alternation (Kiveris et al., 2014) on
    the undirected edge set, which converges in O(log^2 n) rounds whatever
    the graph's diameter.  Large-star links every neighbour larger than a
    node to the smallest id of the node's neighbourhood; small-star links a
    node and its smaller neighbours to the smallest of them.  Each step emits
    one edge per existing edge, never pairs of neighbours, so a hub costs its
    degree.  At the fixed point every component is a star around its
    smallest id.  Each round is written as a checkpoint.
    """
    shared_dir(vertices.sparkSession)
    und = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    # Each undirected edge once, as (larger, smaller).
    pairs = und.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = pairs.checkpoint(eager=True)

    def large_star(p: DataFrame) -> DataFrame:
        both = p.select("u", "v").unionByName(p.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        return out.where(F.col("u") != F.col("v")).distinct()

    def small_star(p: DataFrame) -> DataFrame:
        smallest = p.groupBy("u").agg(F.min("v").alias("m"))
        linked = p.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hubs = smallest.select("u", F.col("m").alias("v"))
        out = linked.unionByName(hubs).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        return out.where(F.col("u") != F.col("v")).distinct()

    for _ in range(max_rounds):
        after = small_star(large_star(pairs)).checkpoint(eager=True)
        changed = (after.join(pairs, ["u", "v"], "left_anti").limit(1).count()
                   + pairs.join(after, ["u", "v"], "left_anti").limit(1).count())
        pairs = after
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    parent = pairs.groupBy("u").agg(F.min("v").alias("component"))
    return (vertices.select("vertex_id").join(parent, vertices["vertex_id"] == parent["u"], "left")
            .select("vertex_id", F.coalesce("component", "vertex_id").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, src_col: str = "src_id",
             dst_col: str = "dst_id", damping: float = 0.85, tolerance: float = 1e-10,
             max_rounds: int = 1000, check_every: int = 5) -> DataFrame:
    """Stationary random-walk rank of every vertex, summing to 1.

    rank(v) = (1 - d)/N + d * (sum over edges u->v of rank(u)/out(u)
    + sum over vertices w without out-edges of rank(w)/N).  Parallel edges
    count with their multiplicity (they are pre-aggregated into one weighted
    edge).

    Because the mass of vertices without out-edges is spread evenly, like the
    teleport term, the ranks are the normalised solution of the simpler
    fixed point x(v) = (1 - d)/N + d * sum over edges u->v of x(u)/out(u);
    every round of that iteration has the same plan, so Spark compiles it
    once.  A round is one join and one aggregate over the weighted edges and
    reads the previous round once.  Every ``check_every`` rounds the values
    are written as a checkpoint, which cuts the plan and bounds the work lost
    with an executor, and compared with the previous round; iteration stops
    when the normalised change is at most ``tolerance`` for every vertex.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    n = vertices.count()
    out_deg = edges.groupBy(F.col(src_col).alias("vertex_id")).agg(F.count(F.lit(1)).alias("_out"))
    weights = (edges.groupBy(F.col(src_col).alias("vertex_id"), F.col(dst_col).alias("dst"))
               .agg(F.count(F.lit(1)).alias("_mult"))
               .join(out_deg, "vertex_id")
               .select("vertex_id", "dst", (F.col("_mult") / F.col("_out")).alias("_w")))
    weights = weights.checkpoint(eager=True)
    ids = vertices.select("vertex_id").checkpoint(eager=True)
    teleport = F.lit((1.0 - damping) / n)
    x = ids.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    previous = None
    # The sum of x is at least 1 - d, so a change of (1 - d) * tolerance in x
    # is at most ``tolerance`` once normalised.
    x_tolerance = (1.0 - damping) * tolerance
    for round_no in range(1, max_rounds + 1):
        flow = (weights.join(x, "vertex_id")
                .groupBy(F.col("dst").alias("vertex_id")).agg(F.sum(F.col("x") * F.col("_w")).alias("_in")))
        updated = ids.join(flow, "vertex_id", "left").select(
            "vertex_id", (teleport + damping * F.coalesce("_in", F.lit(0.0))).alias("x"))
        checking = round_no % check_every == 0 or round_no == max_rounds
        if checking:
            updated = updated.checkpoint(eager=True)
        else:
            updated = updated.persist(StorageLevel.MEMORY_AND_DISK)
            updated.count()
        if previous is not None:
            previous.unpersist()
        previous, x = x, updated
        if checking:
            delta = (x.join(previous.withColumnRenamed("x", "_old"), "vertex_id")
                     .agg(F.max(F.abs(F.col("x") - F.col("_old")))).first()[0] or 0.0)
            if delta <= x_tolerance:
                break
    total = x.agg(F.sum("x")).scalar()
    return x.select("vertex_id", (F.col("x") / total).alias("rank"))
