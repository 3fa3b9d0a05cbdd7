"""Exact k-means over integer vectors, by dictionaries of subvectors.

Dimensions are cut into blocks.  In every chunk of vectors, each block keeps its
distinct subvectors once, and a vector becomes one code per block.  This loses
nothing.  A round computes the exact squared distance of every distinct subvector
to every centroid, and a vector's distance is the sum of those its codes name.  The
sums for new centroids come from counts of the codes in the same way.

A chunk is one row of a written table, so a round is a pass over rows of bounded
size.  Only the sums of each centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
# Dimensions to a block: pairs of small integers repeat often, longer subvectors seldom do.
BLOCK = 2

CHUNKS = "ids array<bigint>, codes binary, sizes array<int>, entries binary"
Batches = Iterator[pa.RecordBatch]


def whole_vectors(vectors: DataFrame, values: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and `point`, floor(scale * x) of each component; vectors of another length or with a null or
    non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce((F.size(values) == dimensions) & F.forall(values, finite), F.lit(False))
    return vectors.filter(sound).select(
        "vec_id", F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("point")
    )


def first_centroids(points: DataFrame, number: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """The vectors whose ids, with the seed, have the smallest SHA-256 digests, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(number).collect()
    return np.array([r["point"] for r in rows], dtype=np.int64)


def _encoded(dimensions: int, block: int) -> Callable[[Batches], Batches]:
    # Differences stay below twice this, and the sum of their squares within 64 bits.
    most = int((2**61 / dimensions) ** 0.5)

    def run(batches: Batches) -> Batches:
        for rows in batches:
            if not len(rows):
                continue
            points = rows["point"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            if np.abs(points).max() >= most:
                raise ValueError(f"components of {most} and more have no exact distances in 64 bits")
            codes, entries = [], []
            for at in range(0, dimensions, block):
                distinct, code = np.unique(points[:, at:at + block], axis=0, return_inverse=True)
                codes.append(code.reshape(-1))
                entries.append(distinct)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([rows["vec_id"].to_pylist()], pa.list_(pa.int64())),
                "codes": [np.stack(codes).astype("<u4").tobytes()],
                "sizes": pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
                "entries": [b"".join(e.astype("<i8").tobytes() for e in entries)],
            })

    return run


def encode_blocks(points: DataFrame, dimensions: int = DIMENSIONS, block: int = BLOCK) -> DataFrame:
    """One row per chunk of vectors: their ids, one code per vector and block, and the blocks' distinct subvectors."""
    if dimensions % block:
        raise ValueError("blocks must divide the dimensions")
    return points.mapInArrow(_encoded(dimensions, block), CHUNKS)


class _Chunk:
    """The codes and dictionaries of one chunk, and what centroids make of them."""

    def __init__(self, rows: pa.RecordBatch, at: int, block: int):
        self.ids = rows["ids"][at].values
        sizes = rows["sizes"][at].as_py()
        self.codes = np.frombuffer(rows["codes"][at].as_py(), "<u4").reshape(len(sizes), -1)
        entries = np.frombuffer(rows["entries"][at].as_py(), "<i8").reshape(-1, block)
        self.entries = np.split(entries, np.cumsum(sizes)[:-1])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
        away = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64)
        parts = np.split(centroids, len(self.entries), axis=1)
        for code, distinct, part in zip(self.codes, self.entries, parts):
            away += np.square(distinct[:, None, :] - part[None, :, :]).sum(axis=2)[code]
        cluster = away.argmin(axis=1)
        return cluster, away[np.arange(len(away)), cluster]

    def sums(self, cluster: np.ndarray, number: int) -> np.ndarray:
        """The sum of the vectors of each cluster."""
        found = []
        for code, distinct in zip(self.codes, self.entries):
            times = np.bincount(cluster * len(distinct) + code, minlength=number * len(distinct))
            found.append(times.reshape(number, -1) @ distinct)
        return np.concatenate(found, axis=1)


def _chunks(batches: Batches, block: int) -> Iterator[_Chunk]:
    for rows in batches:
        for at in range(len(rows)):
            yield _Chunk(rows, at, block)


def moved_centroids(chunks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; one without vectors stays."""
    number, dimensions = centroids.shape

    def run(batches: Batches) -> Batches:
        size, total = np.zeros(number, dtype=np.int64), np.zeros((number, dimensions), dtype=np.int64)
        for chunk in _chunks(batches, block):
            cluster, _ = chunk.nearest(centroids)
            size += np.bincount(cluster, minlength=number)
            total += chunk.sums(cluster, number)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(number, dtype=np.int32), "size": size, "total": total.tolist()})

    sums = chunks.mapInArrow(run, "cluster int, size bigint, total array<bigint>").groupBy("cluster").agg(
        F.sum("size").alias("size"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(dimensions)]).alias("total")
    )
    moved = centroids.copy()
    for row in sums.filter("size > 0").collect():
        moved[row["cluster"]] = [t // row["size"] for t in row["total"]]
    return moved


def nearest_centroids(chunks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    def run(batches: Batches) -> Batches:
        for chunk in _chunks(batches, block):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return chunks.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def _per_cluster(values: list, kind: str) -> Column:
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster"))


def cluster_vectors(vectors: DataFrame, number: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Cluster the vectors in `embedding` and return one row for each.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (its sum over the cluster and over
    all), and centroid_sha256, the digest of the cluster's centroid.  See `whole_vectors` for what is left out.
    Repeated rows count as often as they occur, and fewer vectors than `number` give as many clusters as vectors.
    An empty table gives an empty result.  Other columns are ignored.
    """
    points = whole_vectors(vectors)
    centroids = first_centroids(points, number, seed)
    if not len(centroids):
        return points.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )
    chunks = stored(encode_blocks(points), "subvector-codes")
    centroids = reduce(lambda c, _: moved_centroids(chunks, c), range(rounds), centroids)
    nearest = stored(nearest_centroids(chunks, centroids), "clusters")
    # One row per cluster.
    inertia = dict(nearest.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return nearest.select(
        "*", _per_cluster([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), _per_cluster(digests, "string").alias("centroid_sha256"),
    )
