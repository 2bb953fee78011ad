"""Train/test splitting strategies: random, k-fold, temporal and leave-last-out."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.hashing import DEFAULT_SEED, seeded_uniform
from latentrec.scratch import new_shared_path

HOLDOUT_WEIGHTS = {"train": 0.8, "test": 0.2}

_HISTOGRAM_BITS = 14


def _pair_uniform(seed: int) -> Column:
    return seeded_uniform(seed, "split", "user_id", "movie_id")


def split_name(
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the name of the split each rating is assigned to. Weights are normalized to sum to 1.

    Assignment depends only on the user and the movie, so duplicate pairs never leak across splits.
    """
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    *bounds, total = accumulate(weights.values())
    draw = _pair_uniform(seed)
    split_index = sum(
        ((draw >= bound / total).cast("int") for bound in bounds), F.lit(0)
    )
    return F.get(F.array(*map(F.lit, weights)), split_index)


def write_split(
    ratings: DataFrame,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Write all splits to ``output_dir/split_name=NAME`` in one scan and return them by name."""
    spark = ratings.sparkSession
    output_dir = output_dir or new_shared_path(spark, "split")
    labelled = ratings.withColumn("split_name", split_name(weights, seed))
    labelled.write.partitionBy("split_name").parquet(output_dir)
    written = spark.read.schema(labelled.schema).parquet(output_dir)
    return {
        name: written.filter(F.col("split_name") == name).drop("split_name")
        for name in weights
    }


def fold_number(n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return each rating's zero-based cross-validation fold."""
    return F.floor(_pair_uniform(seed) * n_folds).cast("int")


def time_cutoff(ratings: DataFrame, share: float) -> int | None:
    """Return the smallest ``rated_at`` with at least ``share`` of the ratings at or before it.

    Computes the exact quantile without a sort: each scan builds a histogram with a bounded number
    of buckets, and the next scan narrows the range to the bucket containing the quantile.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1: {share}")
    n_ratings, low, high = ratings.agg(
        F.count("*"), F.min("rated_at"), F.max("rated_at")
    ).first()
    target_rank = math.ceil(Fraction(str(share)) * n_ratings)
    while low != high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        histogram = (
            ratings.filter(F.col("rated_at").between(low, high))
            .groupBy(F.shiftright("rated_at", shift))
            .agg(F.count("*"), F.min("rated_at"), F.max("rated_at"))
        )
        for _, n_in_bucket, low, high in sorted(histogram.collect()):
            if target_rank <= n_in_bucket:
                break
            target_rank -= n_in_bucket
    return low


def latest_movies(ratings: DataFrame) -> DataFrame:
    """Return each user's latest movie by ``(rated_at, movie_id)``, if they rated at least two."""
    return (
        ratings.groupBy("user_id")
        .agg(
            F.max(F.struct("rated_at", "movie_id")).alias("latest"),
            (F.min("movie_id") < F.max("movie_id")).alias("has_others"),
        )
        .filter("has_others")
        .select("user_id", "latest.movie_id")
    )
