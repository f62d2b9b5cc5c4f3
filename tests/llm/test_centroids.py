"""Centroid clusters against a plain version in whole numbers."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from tidewatch.llm.centroids import centroid_clusters, embedding_clusters


def plain(vectors, clusters, rounds, size, scale):
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]
    assign = lambda: {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            if own := [points[i] for i in points if found[i][1] == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def test_clusters_equal_plain_version(spark):
    draw = random.Random(5)
    vectors = [(i, [draw.uniform(-2, 2) for _ in range(4)]) for i in range(120)]
    vectors += [(200 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(40)]  # many equal vectors
    vectors += [(300, None), (301, []), (302, [1.0, 2.0, 3.0]), (303, [1.0, None, 0.0, 0.0]), (304, [math.nan, 0.0, 0.0, 0.0]), (305, [math.inf, 0.0, 0.0, 0.0]), (306, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster string")
    found, centroids = centroid_clusters(table, clusters=6, size=4, scale=8)
    expected, means = plain(vectors, 6, 3, 4, 8)
    assert centroids == means
    assert {(r.id, r.distance, r.cluster) for r in found.collect()} == {(i, d, k) for i, (d, k) in expected.items()}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    found, centroids = centroid_clusters(table, clusters=16, size=2)
    assert len(centroids) == 3 and {r.distance for r in found.collect()} == {0}
    assert centroid_clusters(table, clusters=2, size=2)[1] != [] and [320, 320] not in centroid_clusters(table, clusters=2, rounds=0, size=2)[1]
    assert centroid_clusters(table.limit(0), size=2)[0].count() == 0


def test_far_components_are_bounded(spark):
    table = spark.createDataFrame([(1, [1e30, -1e30]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.distance for r in centroid_clusters(table, clusters=1, size=2, rounds=0)[0].collect()} == {0, 2**55}


def test_inertia_adds_up(spark, tmp_path):
    rows = [(i, [math.sin(i * j) for j in range(64)]) for i in range(1, 60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path))
    sums = found.groupBy("cluster", "cluster_inertia", "inertia", "centroid_sha256").agg(F.sum("distance").alias("d")).collect()
    assert all(r.cluster_inertia == r.d for r in sums) and {r.inertia for r in sums} == {sum(r.d for r in sums)}
    assert len({r.cluster for r in sums}) == len(sums)
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert embedding_clusters(spark, f"{tmp_path}/none").count() == 0
