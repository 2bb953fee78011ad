"""Jobs that profile the rating matrix and prepare it for training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.hashing import DEFAULT_SEED
from latentrec.functions.vectors import explode_factors
from latentrec.operators import factors, matrix
from latentrec.operators.descent import SgdSettings
from latentrec.operators.splitting import HOLDOUT_WEIGHTS, write_split
from latentrec.schema import ITEM, USER, union_sides
from latentrec.sources.catalog import Catalog

_THIRTY_DAYS_SECONDS = 30 * 24 * 60 * 60


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix: size, density, rating statistics and maximum history lengths.

    Returns one row. ``n_rows`` counts all input rows; the other metrics cover valid ratings only.
    """
    catalog = Catalog(spark, data_dir)
    n_rows = catalog.table("ratings").agg(F.count("*")).scalar()
    return matrix.profile_ratings(catalog.ratings()).select(n_rows.alias("n_rows"), "*")


def approx_matrix_growth(
    spark: SparkSession, data_dir: str, *, period_seconds: int = _THIRTY_DAYS_SECONDS
) -> DataFrame:
    """Estimate growth in users, movies and rated pairs over time, for capacity planning.

    Returns cumulative counts for each ``period_no`` that has ratings. ``n_ratings`` is exact;
    ``n_users``, ``n_movies`` and ``n_pairs`` are accurate to about 1%.
    """
    return matrix.compute_growth(Catalog(spark, data_dir).ratings(), period_seconds)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Predictions across components are not supported by any rating. Returns each ``side`` and
    ``entity_id`` with its component's ``island_id`` (the smallest user id) and ``n_members``.
    """
    return matrix.find_rating_components(Catalog(spark, data_dir).ratings())


def ratings_dense_core(
    spark: SparkSession, data_dir: str, *, min_movies: int = 5, min_users: int = 5
) -> DataFrame:
    """Filter the ratings to their k-core, dropping users and movies with too few ratings.

    Returns the largest subset of valid ratings, including duplicates, in which each user has at
    least ``min_movies`` distinct movies and each movie has at least ``min_users`` distinct users.
    """
    return matrix.filter_to_k_core(
        Catalog(spark, data_dir).ratings(), min_movies, min_users
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the ratings deterministically and write each split to its own table.

    Returns every valid rating with its ``split_name``. All ratings of a user-movie pair are
    assigned to the same split.
    """
    splits = write_split(Catalog(spark, data_dir).ratings(), weights, seed, output_dir)
    labelled_dfs = (
        df.withColumn("split_name", F.lit(name)) for name, df in splits.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users and movies that need a factor vector, with their rating counts.

    Returns ``side``, ``entity_id``, ``n_ratings`` and the distinct count ``n_counterparts``.
    """
    return matrix.compute_entity_stats(Catalog(spark, data_dir).ratings())


def entity_subset(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Select a deterministic subset of users and movies for spot-checking recommendations.

    Returns ``side`` and ``entity_id`` for the ``count`` smallest ids on each side.
    """
    ratings = Catalog(spark, data_dir).ratings()
    return union_sides(lambda side: factors.smallest_ids(ratings, side, count))


def init_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SgdSettings.rank,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Initialize user and movie factor vectors with seeded uniform values in [0, 1).

    Returns one row per ``side``, ``entity_id`` and component ``k``, with its value in ``factor``.
    """
    ratings = Catalog(spark, data_dir).ratings()
    vectors = union_sides(
        lambda side: factors.initial_factors(ratings, side, rank, seed)
    )
    return explode_factors(vectors)


def init_user_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SgdSettings.rank,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Initialize the user vectors as a factor table that downstream jobs can read.

    Returns ``user_id`` and ``factors``.
    """
    return factors.initial_factors(Catalog(spark, data_dir).ratings(), USER, rank, seed)


def init_item_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = SgdSettings.rank,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Initialize the movie vectors as a factor table that downstream jobs can read.

    Returns ``movie_id`` and ``factors``.
    """
    return factors.initial_factors(Catalog(spark, data_dir).ratings(), ITEM, rank, seed)


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the ratings with the stored user and movie vectors.

    Returns ``user_id``, ``movie_id``, ``rating``, ``user_vector`` and ``item_vector``.
    """
    catalog = Catalog(spark, data_dir)
    return factors.with_vectors(
        catalog.ratings().drop("rated_at"), catalog.model(), "inner"
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's ratings in training order and attach the movie vectors.

    Returns one row per rating that has both vectors, with its ``pos`` from 1 to ``history_len``.
    """
    catalog = Catalog(spark, data_dir)
    return factors.history_entries(catalog.ratings(), catalog.model(), USER)


def item_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each movie's ratings in training order and attach the user vectors.

    Returns one row per rating that has both vectors, with its ``pos`` from 1 to ``history_len``.
    """
    catalog = Catalog(spark, data_dir)
    return factors.history_entries(catalog.ratings(), catalog.model(), ITEM)


def factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored vectors by status: missing, wrong length, non-finite, zero or valid.

    Returns one row per ``side`` and ``verdict`` with ``n_vectors`` and, where the norm is defined,
    ``mean_norm`` and ``max_norm``.
    """
    model = Catalog(spark, data_dir).unchecked_model()
    return union_sides(lambda side: factors.audit_factors(model.of(side), model.rank))
