"""Predict ratings for any table that has ``user_id`` and ``movie_id``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot
from latentrec.operators.ordering import number_rows
from latentrec.operators.skew import lookup_join
from latentrec.schema import ITEM, SIDES, USER, Factors, Side
from latentrec.scratch import materialize

IdColumns = tuple[str, str]

_ID_COLUMNS = ("user_id", "movie_id")
_VECTORS = ("_user_vector", "_item_vector")


def _with_vectors(
    pairs: DataFrame,
    model: Factors,
    how: str,
    ids: IdColumns,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join both vectors under internal names to avoid collisions with the caller's columns."""
    tables = {
        key: model.of(side).select(side.id, "factors").toDF(key, vector)
        for side, key, vector in zip(SIDES, ids, _VECTORS)
    }
    return lookup_join(pairs, tables, how, source)


def predict(
    pairs: DataFrame,
    model: Factors,
    column: str = "prediction",
    how: str = "left",
    ids: IdColumns = _ID_COLUMNS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the unclipped dot product of the user and movie vectors.

    Rows with an unknown id get null, or are dropped if ``how`` is ``inner``. For ``source``, see
    :func:`~latentrec.operators.skew.lookup_join`.
    """
    joined = _with_vectors(pairs, model, how, ids, source)
    return joined.withColumn(column, dot(*_VECTORS, model.rank)).drop(*_VECTORS)


def predict_with_models(pairs: DataFrame, models: Mapping[str, Factors]) -> DataFrame:
    """Add a prediction column per named model, keeping only pairs that every model can score."""
    scored = pairs
    for column, model in models.items():
        scored = predict(scored, model, column, "inner", source=pairs)
    return scored


def predict_nonzero(
    pairs: DataFrame, model: Factors, source: DataFrame | None = None
) -> DataFrame:
    """Add ``prediction``, null where :func:`transform` would drop the row."""
    scored = predict(pairs, model, source=source)
    return scored.withColumn("prediction", F.nullif("prediction", F.lit(0.0)))


def transform(
    pairs: DataFrame,
    model: Factors,
    column: str = "prediction",
    ids: IdColumns = _ID_COLUMNS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the prediction, dropping pairs with an unknown id and those that score exactly 0."""
    # Filters are not pushed down through explode, so the dot product is computed only once.
    prediction = F.explode(F.array(dot(*_VECTORS, model.rank)))
    scored = _with_vectors(pairs, model, "inner", ids, source).withColumn(
        column, prediction
    )
    return scored.filter(F.col(column) != 0).drop(*_VECTORS)


def score_pairs(pairs: DataFrame, model: Factors) -> DataFrame:
    """Score every pair and flag which ids are known; the prediction is 0 if either is unknown."""
    columns = {
        "user_known": F.isnotnull(_VECTORS[0]),
        "movie_known": F.isnotnull(_VECTORS[1]),
        "prediction": F.coalesce(dot(*_VECTORS, model.rank), F.lit(0.0)),
    }
    return (
        _with_vectors(pairs, model, "left", _ID_COLUMNS)
        .withColumns(columns)
        .drop(*_VECTORS)
    )


def with_mean_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``user_mean``, ``movie_mean`` and ``global_mean``, null where there are no ratings."""

    def compute_means(side: Side, column: str) -> DataFrame:
        return ratings.groupBy(side.id).agg(F.avg("rating").alias(column))

    tables = {
        side.id: compute_means(side, name)
        for side, name in zip(SIDES, ["user_mean", "movie_mean"])
    }
    return lookup_join(pairs, tables).withColumn(
        "global_mean", ratings.agg(F.avg("rating")).scalar()
    )


def predict_with_fallback(
    pairs: DataFrame, model: Factors, ratings: DataFrame
) -> DataFrame:
    """Predict with the model, falling back to the movie, user and global mean, in that order.

    ``basis`` records which predictor was used.
    """
    predictors = ["model", "movie_mean", "user_mean", "global_mean"]
    candidates = predict(
        with_mean_ratings(pairs, ratings), model, "model", source=pairs
    )
    basis = F.coalesce(*(F.when(F.isnotnull(name), name) for name in predictors))
    return candidates.withColumns(
        {"basis": basis, "prediction": F.coalesce(*predictors)}
    ).drop(*predictors)


def predict_bias_baseline(
    pairs: DataFrame, ratings: DataFrame, damping: float
) -> DataFrame:
    """Add ``global_mean`` and a ``prediction`` of global mean + movie bias + user bias.

    A movie's bias is its mean residual; a user's is their mean residual after removing movie
    biases. Both are shrunk as if there were ``damping`` extra ratings with zero residual, so an
    unknown id has zero bias.
    """
    if not damping >= 0:
        raise ValueError(f"damping must not be negative: {damping}")
    mean = F.lit(ratings.agg(F.avg("rating")).first()[0]).cast("double")

    def fit_biases(df: DataFrame, side: Side, baseline: Column) -> DataFrame:
        bias = F.sum(F.col("rating") - baseline) / (F.count("*") + damping)
        return materialize(
            df.groupBy(side.id).agg(bias.alias(f"{side.name}_bias")), "biases"
        )

    item_biases = {ITEM.id: fit_biases(ratings, ITEM, mean)}
    user_biases = {
        USER.id: fit_biases(
            lookup_join(ratings, item_biases, "inner"), USER, mean + F.col("item_bias")
        )
    }
    prediction = mean + F.zeroifnull("item_bias") + F.zeroifnull("user_bias")
    return (
        lookup_join(pairs, item_biases | user_biases)
        .withColumns({"global_mean": mean, "prediction": prediction})
        .drop("item_bias", "user_bias")
    )


def rerank(requests: DataFrame, model: Factors) -> DataFrame:
    """Rank each request's distinct, known candidates by ``score``, for requests of any size."""
    candidates = requests.select("request_id", "user_id", "movie_id").distinct()
    scored = predict(candidates, model, "score", "inner", source=requests)
    sort_order = [F.desc("score"), "movie_id"]
    ranked = number_rows(scored, ["request_id", "user_id"], sort_order, source=requests)
    return ranked.select(*scored.columns, F.col("pos").cast("int").alias("pos"))
