"""k-means clustering of keyed profile vectors, iterated to a fixpoint.

Points are rows with an ``array<double>`` vector. Centroids are few (k vectors)
and travel to the executors inside the expression; assignment and centroid
updates are distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _distance(vec: Column, centroid: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centroid])
    sq = F.zip_with(vec, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def _assign(points: DataFrame, vec: str, centroids: list[list[float]]) -> DataFrame:
    dists = F.array(*[_distance(F.col(vec), c) for c in centroids])
    return (points.withColumn("_d", dists)
            .withColumn("cluster", (F.array_position("_d", F.array_min("_d")) - 1).cast("int"))
            .withColumn("distance", F.col("_d")[F.col("cluster")]).drop("_d"))


def _means(assigned: DataFrame, vec: str, dims: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(
        *[F.avg(F.col(vec)[i]).alias(f"m{i}") for i in range(dims)]).collect()
    return {r["cluster"]: [r[f"m{i}"] for i in range(dims)] for r in rows}


def _farthest_first(points: DataFrame, id_col: str, vec: str, k: int) -> list[list[float]]:
    first = points.orderBy(id_col).select(vec).first()[0]
    centroids = [list(first)]
    while len(centroids) < k:
        nearest = F.array_min(F.array(*[_distance(F.col(vec), c) for c in centroids]))
        row = (points.withColumn("_near", nearest)
               .agg(F.max_by(F.col(vec), F.struct(F.col("_near"), -F.col(id_col))).alias("v"),
                    F.max("_near").alias("far"))
               .first())
        if not row["far"]:
            raise ValueError(f"only {len(centroids)} distinct vectors for {k} clusters")
        centroids.append(list(row["v"]))
    return centroids


def kmeans(points: DataFrame, id_col: str, vec: str, k: int) -> DataFrame:
    """Assign each point to one of ``k`` clusters (Lloyd's algorithm).

    Starts from farthest-first seeds, then alternates assignment (nearest
    centroid, ties to the smaller cluster) and centroid update (mean of members)
    until the centroids stop changing. An empty cluster is re-seeded with the
    point farthest from its centroid. The loop ends only when no centroid moves (up
    to rounding of the means); fewer than ``k`` distinct vectors could never settle
    and raise an error. Returns ``id_col``, ``cluster`` and ``distance`` to
    the cluster's centroid.
    """
    dims = len(points.select(vec).first()[0])
    centroids = _farthest_first(points, id_col, vec, k)
    while True:
        assigned = _assign(points, vec, centroids)
        means = _means(assigned, vec, dims)
        missing = [j for j in range(k) if j not in means]
        for j in missing:
            far = assigned.agg(F.max_by(F.col(vec), F.struct("distance", -F.col(id_col)))).first()[0]
            means[j] = list(far)
        updated = [means[j] for j in range(k)]
        settled = not missing and all(
            abs(a - b) <= 1e-12 * max(1.0, abs(b)) for new, old in zip(updated, centroids)
            for a, b in zip(new, old))
        centroids = updated
        if settled:
            return _assign(points, vec, centroids).select(id_col, "cluster", "distance")
