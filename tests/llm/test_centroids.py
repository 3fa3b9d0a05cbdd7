"""Clusters of vectors against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from cumulus.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, point string, ids string"


def plain_clusters(vectors, number=16, rounds=3):
    """Rows of `cluster_vectors` by its definition, one vector and component at a time."""
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in vectors
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    first = sorted(kept, key=lambda r: (r[0] is None, digest(r[0]), r[1]))
    middle = [v for _, v in first[:number]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, rows in groups.items():
            middle[k] = [sum(x) // len(rows) for x in zip(*rows)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, d, k in found:
        inertia[k] += d
    text = lambda k: hashlib.sha256(",".join(map(str, middle[k])).encode()).hexdigest()
    return Counter((i, k, d, inertia[k], sum(inertia.values()), text(k)) for i, d, k in found)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x", "x", "x") for i, v in vectors], SCHEMA).repartition(3)


def made_up(n, seed=3):
    rng = random.Random(seed)
    hubs = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(5)]
    # Multiples of 1/256 are exact in 32 bits.
    return [(i, [round(256 * rng.gauss(h, 0.1)) / 256 for h in rng.choice(hubs)]) for i in range(n)]


def test_equals_plain_clusters(spark):
    vectors = made_up(400)
    vectors += [(i, vectors[7][1]) for i in range(500, 700)]  # many copies of one vector
    vectors += [vectors[3], vectors[3], (None, vectors[4][1])]
    broken = vectors[5][1][:-1]
    vectors += [(800, None), (801, []), (802, broken), (803, [*broken, None]), (804, [*broken, math.nan]),
                (805, [*broken, -math.inf]), (806, [1000.0] * 64)]
    got = Counter(map(tuple, centroids.cluster_vectors(table(spark, vectors)).collect()))
    assert got == plain_clusters(vectors)


def test_few_vectors_and_none(spark):
    few = made_up(3)
    assert Counter(map(tuple, centroids.cluster_vectors(table(spark, few)).collect())) == plain_clusters(few)
    none = centroids.cluster_vectors(table(spark, [(1, None)]))
    assert none.collect() == []
    assert none.dtypes == centroids.cluster_vectors(table(spark, few)).dtypes


def test_codes_lose_nothing(spark):
    points = centroids.whole_vectors(table(spark, made_up(50)))
    want = {r["vec_id"]: r["point"] for r in points.collect()}
    batches = centroids.encode_blocks(points, block=4).toArrow().to_batches()
    got = {}
    for chunk in centroids._chunks(batches, 4):
        rows = [distinct[code] for code, distinct in zip(chunk.codes, chunk.entries)]
        for k, i in enumerate(chunk.ids.to_pylist()):
            got[i] = [int(x) for part in rows for x in part[k]]
    assert got == want
