"""K-means on vectors of 64 whole numbers, with exact distances from bit planes.

A vector is kept as bit planes: one 64-bit word for each binary digit, holding
that digit of all 64 components, and a last one for the signs.  The dot product
of two vectors is the sum over all pairs of their planes of 2**(i + j) times the
ones that they share, so an AND and a count of bits replace 64 multiplications.

Each round reads the planes once.  Tasks add up their vectors by centroid and
pass on one row per centroid, whatever the size of a cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.text_blocks import prepare, settle, string_buffers, unused_name
from loglens.sources.tables import read_table

WIDTH = 64
#: Components stay below 2**MOST_BITS, so that a squared distance fits 64 bits.
MOST_BITS = 27
#: Vectors that are compared at a time.
CHUNK = 8192


def to_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes of each row of ``numbers`` one after another, and how many each has.

    A row has only the planes that its largest component needs; its last one holds the signs.
    """
    size = np.where(numbers < 0, ~numbers, numbers).max(axis=1, initial=0)
    counts = np.frexp(size.astype(np.float64))[1] + 1
    most = int(counts.max(initial=1))
    planes = np.empty((len(numbers), most), np.uint64)
    for i in range(most):
        planes[:, i] = np.packbits((numbers >> i) & 1, axis=1, bitorder="little").view(np.uint64).ravel()
    return planes[np.arange(most) < counts[:, None]], counts


def spread_planes(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row per plane and one column per vector; vectors with fewer planes repeat their signs."""
    first = np.cumsum(counts) - counts
    return np.stack([flat[first + np.minimum(i, counts - 1)] for i in range(int(counts.max(initial=1)))])


def to_numbers(planes: np.ndarray) -> np.ndarray:
    """The vectors of ``planes``, one in each row."""
    out = np.zeros((planes.shape[1], WIDTH), np.int64)
    for i, plane in enumerate(planes):
        bits = np.unpackbits(plane[:, None].view(np.uint8), axis=1, bitorder="little").astype(np.int64)
        out += bits * (-(1 << i) if i == len(planes) - 1 else 1 << i)
    return out


def dot_products(planes: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """The dot product of every vector with one centroid, both as planes."""
    height, other = len(planes), len(centroid)
    by_power = np.zeros((height + other - 1, planes.shape[1]), np.int32)
    for j, plane in enumerate(centroid):
        shared = np.bitwise_count(planes & plane).astype(np.int32)
        shared[-1] *= -1
        if j == other - 1:
            shared *= -1
        by_power[j:j + height] += shared
    out = np.zeros(planes.shape[1], np.int64)
    for power, ones in enumerate(by_power):
        out += ones.astype(np.int64) << power
    return out


def nearest(planes: np.ndarray, numbers: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equally near ones, and the squared distance."""
    own = (numbers * numbers).sum(axis=1)
    best, least = np.zeros(len(own), np.int64), np.full(len(own), np.iinfo(np.int64).max)
    for i, centroid in enumerate(centroids):
        row = np.array([centroid], np.int64)
        distance = own - 2 * dot_products(planes, to_planes(row)[0]) + (row * row).sum()
        closer = distance < least
        best[closer], least[closer] = i, distance[closer]
    return best, least


def _chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Planes and numbers of the vectors in a binary column, some thousand at a time."""
    for first in range(0, len(column), CHUNK):
        data, offsets = string_buffers(column.slice(first, CHUNK))
        flat = data[offsets[0]:offsets[-1]].view(np.uint64) if offsets[0] % 8 == 0 else data[offsets[0]:offsets[-1]].copy().view(np.uint64)
        planes = spread_planes(flat, np.diff(offsets) // 8)
        yield planes, to_numbers(planes)


def _encode(scale: int) -> Callable:
    """Turn arrays of 64 finite doubles into the planes of floor(scale * x)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            with np.errstate(over="ignore"):
                scaled = np.floor(values * scale)
            fits = (np.abs(scaled) < 1 << MOST_BITS).all(axis=1)
            if not fits.all():
                raise ValueError(f"a component times {scale} is not below 2**{MOST_BITS}: squared distances would not fit 64 bits")
            flat, counts = to_planes(scaled.astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum(counts) * 8]).astype(np.int32)
            planes = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), planes], ["row", "planes"])
    return run


def bit_planes(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The usable vectors as ``row`` (a struct of the other columns) and ``planes`` of floor(``scale`` * x).

    Left out are vectors that are null or haven't exactly 64 components, and those with a
    null, NaN or infinite one.
    """
    whole = F.col(vector).cast("array<double>")
    usable = (F.size(whole) == WIDTH) & F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    others = [c for c in vectors.columns if c.lower() != vector.lower()]
    rows = vectors.where(usable).select(F.struct(*others).alias("row"), whole.alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    return settle(prepare(rows).mapInArrow(_encode(scale), f"row {kind}, planes binary"), "bit-planes")


def cluster_sums(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, tuple[int, int, list[int]]]:
    """For each centroid with vectors: their number, summed squared distances and summed components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), WIDTH + 2), np.int64)
        for batch in batches:
            for planes, numbers in _chunks(batch.column("planes")):
                best, distance = nearest(planes, numbers, centroids)
                for i in np.unique(best).tolist():
                    mine = best == i
                    sums[i] += np.concatenate([[mine.sum(), distance[mine].sum()], numbers[mine].sum(axis=0)])
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.select("planes").mapInArrow(run, "cluster long, sums array<long>")
    # A row per centroid and component, each summed as a decimal, which can't overflow.
    totals = parts.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    out: dict[int, list[int]] = {}
    for r in totals.collect():
        out.setdefault(r.cluster, [0] * (WIDTH + 2))[r["at"]] = int(r.total)
    return {i: (row[0], row[1], row[2:]) for i, row in out.items()}


def cluster_vectors(vectors: DataFrame, seeds: Column, k: int = 8, rounds: int = 10, vector: str = "embedding",
                    scale: int = 1024) -> DataFrame:
    """The usable vectors (see :func:`bit_planes`) with the cluster that each belongs to.

    The ``k`` vectors with the smallest ``seeds``, a column over the other columns
    of ``vectors``, are the first centroids, equal ones in the order of their planes.  A round
    assigns every vector to the nearest centroid (of equally near ones to the
    first) and moves each centroid to the mean of its vectors, rounded down;
    a centroid without vectors stays.  Vectors are then assigned once more.

    The other columns stay, but for ones named like the new columns: ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all), and ``centroid``.  Repeated rows each count.  Without
    usable vectors there are no rows.
    """
    added = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid": "array<long>"}
    kept = [c for c in vectors.columns if c.lower() not in added or c == vector]
    order = unused_name(vectors, "seed_order")
    rows = bit_planes(vectors.select(*kept, seeds.alias(order)), vector, scale)
    first = rows.orderBy(f"row.{order}", "planes").limit(k).select("planes").collect()
    centroids = [to_numbers(np.frombuffer(r.planes, np.uint64)[:, None])[0].tolist() for r in first]
    for _ in range(rounds):
        moved = list(centroids)
        for i, (count, _, sums) in cluster_sums(rows, centroids).items():
            moved[i] = [s // count for s in sums]
        if moved == centroids:
            break
        centroids = moved
    inertia = {i: total for i, (_, total, _) in cluster_sums(rows, centroids).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(*chunk, centroids) for chunk in _chunks(batch.column("planes"))]
            best, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best, pa.int32()), pa.array(distance)],
                                             ["row", "cluster", "distance"])

    kind = rows.schema["row"].dataType.simpleString()
    spark = rows.sparkSession
    clusters = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids)],
                                     "of int, cluster_inertia long, inertia long, centroid array<long>")
    found = rows.mapInArrow(run, f"row {kind}, cluster int, distance long")
    return found.join(F.broadcast(clusters), F.col("cluster") == F.col("of")).select(
        *[F.col("row").getField(c).alias(c) for c in kept if c != vector], *added)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components, and what each centroid became."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found = cluster_vectors(vectors, order)
    name = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))
