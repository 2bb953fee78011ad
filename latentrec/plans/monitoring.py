"""Jobs that monitor the stored model's quality on historical and new ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.metrics import rmse
from latentrec.operators import evaluation, list_quality, scoring
from latentrec.operators.descent import SgdSettings
from latentrec.operators.ingest import valid_deliveries
from latentrec.operators.recommend import LIST_LENGTH, recommend
from latentrec.operators.sgd import single_pass
from latentrec.operators.skew import lookup_join
from latentrec.schema import USER
from latentrec.scratch import materialize
from latentrec.sources.catalog import Catalog


def _score_events(catalog: Catalog) -> DataFrame:
    return scoring.transform(
        catalog.events(), catalog.model(), source=catalog.table("rating_feed")
    )


def history_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on the rating history, as a baseline for the feed RMSE.

    Returns one row: ``rmse`` and ``n_scored``.
    """
    catalog = Catalog(spark, data_dir)
    scored = scoring.transform(catalog.ratings(), catalog.model())
    return scored.agg(rmse().alias("rmse"), F.count("*").alias("n_scored"))


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and coverage on new ratings.

    Returns one row: ``n_events``, ``n_scored`` and ``rmse``. Redelivered events are deduplicated.
    """
    catalog = Catalog(spark, data_dir)
    feed = catalog.table("rating_feed")
    return scoring.predict_nonzero(catalog.events(), catalog.model(), source=feed).agg(
        F.count("*").alias("n_events"),
        F.count("prediction").alias("n_scored"),
        rmse().alias("rmse"),
    )


def model_rmse_interval(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for the RMSE on new ratings, to distinguish drift from noise.

    Returns one row: ``n_users``, ``n_scored``, ``rmse``, ``rmse_low`` and ``rmse_high``.
    """
    catalog = Catalog(spark, data_dir)
    scored = _score_events(catalog)
    return evaluation.rmse_interval(scored, confidence)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the error on new ratings by the user's or movie's historical rating count.

    Returns ``n_scored``, ``rmse`` and ``mae`` per ``side`` and ``min_support``, the rating count
    rounded down to a power of ten.
    """
    catalog = Catalog(spark, data_dir)
    scored = _score_events(catalog)
    return evaluation.error_by_support(scored, catalog.ratings())


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual values for new ratings, in half-star prediction bins.

    Returns ``band_no``, ``n_scored``, ``mean_prediction``, ``mean_rating`` and ``rmse``.
    """
    catalog = Catalog(spark, data_dir)
    return evaluation.calibration(_score_events(catalog))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute error percentiles to show the tail of the error distribution.

    Returns ``pct`` from 1 to 99 and ``abs_error``, computed over the rating history.
    """
    catalog = Catalog(spark, data_dir)
    return evaluation.error_percentiles(
        scoring.transform(catalog.ratings(), catalog.model())
    )


def training_loss(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.1
) -> DataFrame:
    """Compute the stored model's regularized training loss.

    Returns one row: ``n_ratings``, ``squared_error``, ``penalty`` and ``loss``, which is
    ``squared_error + penalty``.
    """
    catalog = Catalog(spark, data_dir)
    return evaluation.penalised_loss(catalog.ratings(), catalog.model(), penalty)


def ranking_metrics(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH, liked_from: float = 4.0
) -> DataFrame:
    """Evaluate top-``k`` recommendations against the movies that users later rated highly.

    Returns one row: ``n_users``, and their mean hit rate, precision, recall and NDCG.
    """
    catalog = Catalog(spark, data_dir)
    high_ratings = valid_deliveries(catalog.table("rating_feed")).filter(
        F.col("rating") >= liked_from
    )
    relevant = high_ratings.select("user_id", "movie_id").distinct()
    model = catalog.model()
    ground_truth = lookup_join(
        relevant, {"user_id": model.users.select("user_id")}, "left_semi"
    )
    return list_quality.compute_ranking_metrics(
        recommend(model, USER, k, only=high_ratings), ground_truth, k
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Report each movie's exposure in the top-``k`` recommendations alongside its popularity.

    Returns every known ``movie_id`` with ``n_lists``, ``n_first``, ``mean_pos`` and ``n_ratings``.
    """
    catalog = Catalog(spark, data_dir)
    model = catalog.model()
    return list_quality.compute_exposure(
        recommend(model, USER, k), model.items, catalog.ratings()
    )


def recommendation_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Measure how much a model refresh would change recommendations for users with new ratings.

    Only the penalty and step size in ``settings`` are used. Returns ``n_users`` and
    ``n_new_leaders``, grouped by ``n_new_movies``, the number of new movies in a user's list.
    """
    catalog = Catalog(spark, data_dir)
    model = catalog.model()
    events = materialize(catalog.events(), "events")
    updated_users = materialize(single_pass(events, model, USER, settings), "moved")
    baseline = recommend(model, USER, k, only=updated_users)
    return list_quality.compute_churn(
        baseline, recommend(replace(model, users=updated_users), USER, k)
    )
