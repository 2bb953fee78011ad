"""Cluster users or movies by their latent vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.hashing import DEFAULT_SEED
from latentrec.functions.vectors import aggregate_componentwise, squared_distance
from latentrec.operators.skew import repartition_if_small
from latentrec.schema import Side
from latentrec.scratch import materialize


def cluster_vectors(
    vectors: DataFrame,
    side: Side,
    rank: int,
    n_segments: int,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each id's k-means ``segment_no`` and its ``sq_distance`` to the segment centroid."""
    if vectors.isEmpty():
        return vectors.selectExpr(side.id, "0 AS segment_no", "0D AS sq_distance")
    points = repartition_if_small(vectors, side.id).withColumn(
        "features", array_to_vector("factors")
    )
    k_means = KMeans(
        k=n_segments, maxIter=iterations, seed=seed, predictionCol="segment_no"
    )
    centroid = aggregate_componentwise("avg", "factors", rank).alias("centre")
    points.persist()
    try:
        assignments = k_means.fit(points).transform(points)
        centroids = materialize(
            assignments.groupBy("segment_no").agg(centroid), "centres"
        )
    finally:
        points.unpersist()
    # Safe to broadcast: there is one centroid per segment, regardless of table size.
    return assignments.join(F.broadcast(centroids), "segment_no").select(
        side.id,
        "segment_no",
        squared_distance("factors", "centre", rank).alias("sq_distance"),
    )
