"""Ranking quality, exposure and churn metrics for recommendation lists."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute mean hit rate, precision, recall and NDCG at ``k`` over the users in ``relevant``.

    ``relevant`` holds distinct user-movie pairs, and ``recommendations`` gives the ``pos`` of each
    recommended pair.
    """
    ideal_dcgs = np.cumsum(1 / np.log2(np.arange(2, k + 2)))
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_liked", F.lit(k)).cast("int")
    )
    per_user = (
        relevant.join(recommendations, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            F.count("pos").alias("n_hits"),
            F.zeroifnull(F.sum(1 / F.log2(F.col("pos") + 1))).alias("gain"),
        )
    )
    return per_user.agg(
        F.count("*").alias("n_users"),
        F.avg((F.col("n_hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("n_hits") / k).alias(f"precision_at_{k}"),
        F.avg(F.col("n_hits") / F.col("n_liked")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute recommendation counts, mean position and rating count for each of ``movies``."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("pos") == 1).alias("n_first"),
        F.avg("pos").alias("mean_pos"),
    )
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    return (
        movies.select("movie_id")
        .join(exposure, "movie_id", "left")
        .join(rating_counts, "movie_id", "left")
        .fillna(0, ["n_lists", "n_first", "n_ratings"])
    )


def compute_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the users in ``after`` by how many movies are new to their list.

    ``n_new_leaders`` counts the users in each group whose top-ranked movie changed.
    """
    previous = before.select("user_id", "movie_id", F.col("pos").alias("pos_before"))
    per_user = (
        after.join(previous, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count_if(F.isnull("pos_before")).alias("n_new_movies"),
            F.count_if(F.expr("pos = 1 AND NOT pos_before <=> 1")).alias("new_leader"),
        )
    )
    return per_user.groupBy("n_new_movies").agg(
        F.count("*").alias("n_users"), F.sum("new_leader").alias("n_new_leaders")
    )
