"""Centroid clustering of embeddings in integer arithmetic, so that every run gives the same clusters.

Vectors are scaled and floored once.  Distances to the centroids, which are literals of the plan, and the sums that move
them are column expressions; only the centroids themselves pass through the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.store import stored

#: Scaled components beyond this count as this, so that squared distances of up to 64 components fit 64 bits.
FARTHEST = 2**27


def integer_points(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``point``, the floored scaled components, and its squared ``length``, of every vector with ``size`` finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), x.cast("double") * scale))).cast("long")
    kept = vectors.where((F.size(vector_col) == size) & F.forall(vector_col, finite))
    points = kept.select(F.col(id_col).alias("id"), F.transform(vector_col, whole).alias("point"))
    return points.withColumn("length", F.expr("aggregate(point, 0L, (total, x) -> total + x * x)"))


def nearest(centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones, the smallest number.

    A distance is the squared length of both less twice their product, which takes half the time of squared gaps.
    """

    def distance(centroid: list[int]) -> str:
        product = f"aggregate(zip_with(point, array({', '.join(f'{x}L' for x in centroid)}), (a, b) -> a * b), 0L, (total, x) -> total + x)"
        return f"length + {sum(x * x for x in centroid)}L - 2L * {product}"

    return F.expr(f"array_min(array({', '.join(f'struct({distance(c)} as distance, {i} as cluster)' for i, c in enumerate(centroids))}))")


def centroid_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector to the nearest of ``clusters`` centroids; returns the assignments and the final centroids.

    Centroids start as the vectors with the smallest SHA-256 of ``seed:id``.  Each of ``rounds`` rounds assigns every vector
    and moves each non-empty centroid to the floored mean of its vectors.  The assignments have ``id``, ``cluster`` and
    ``distance``, the squared one.  Vectors of another size, null vectors and those with a component that is null or not
    finite are left out.  Rows repeated with their id are clustered each, and may start two equal centroids, of which the
    second stays empty.  A null id never starts a centroid while others are left.  With fewer vectors there are fewer
    centroids; an empty table gives no rows.  Other columns are ignored.
    """
    points = stored(integer_points(vectors, size, scale, id_col, vector_col), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [row.point for row in points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()]
    if not centroids:
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        sums = [F.sum(F.col("point")[i]).alias(f"sum_{i}") for i in range(size)]
        for row in points.groupBy(nearest(centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("members"), *sums).collect():
            centroids[row.cluster] = [row[f"sum_{i}"] // row.members for i in range(size)]
    assigned = points.select("id", nearest(centroids).alias("nearest"))
    return stored(assigned.select("id", "nearest.cluster", "nearest.distance"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster, and how tight that cluster and all of them are."""
    assigned, centroids = centroid_clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    by_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return assigned.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        by_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests).cast("string").alias("centroid_sha256"),
    )
