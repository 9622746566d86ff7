"""Centroid clusters against a plain count in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerline.llm import centroid_clusters as cc


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=draw)[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


def made_up_vectors():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)] + [(3, rows[5][1]), (3, rows[5][1])]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [*[1.0] * 63, None], [*[1.0] * 63, math.nan], [*[1.0] * 63, math.inf]]
    return rows + [(300 + i, v) for i, v in enumerate(odd)]


def test_clusters_match_plain_count(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    for clusters, rounds in [(12, 3), (400, 1)]:
        found, centroids = cc.centroid_clusters(df, clusters=clusters, rounds=rounds)
        expected = plain_clusters(rows, clusters, rounds)
        assert (sorted(map(tuple, found.collect())), centroids) == expected


def test_pivots_rule_out_no_nearest_centroid():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-9, 9, (500, 64)), rng.integers(-9, 9, (30, 64))
    centroids[7] = centroids[3]
    pivots = centroids[:5]
    found, distance = cc.nearest(vectors, cc.pivot_distances(vectors, pivots), centroids, pivots)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert found.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_report(spark, scratch):
    df = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<double>")
    df.write.parquet(f"{scratch}/some/embeddings.parquet")
    df.limit(0).write.parquet(f"{scratch}/none/embeddings.parquet")
    out = cc.cluster_report(spark, f"{scratch}/some").collect()
    assert len(out) == 192 and {r.inertia for r in out} == {sum(r.distance for r in out)}
    for r in out:
        assert r.cluster_inertia == sum(o.distance for o in out if o.cluster == r.cluster)
    assert cc.cluster_report(spark, f"{scratch}/none").count() == 0
