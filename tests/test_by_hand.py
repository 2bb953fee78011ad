"""Tests that check jobs against hand-computed results on small synthetic tables."""

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from latentrec.operators import scoring
from latentrec.operators.descent import SgdSettings
from latentrec.plans import monitoring, serving, validation
from latentrec.sources.catalog import Catalog
from tests import brute_force as naive
from tests.compare import assert_same_rows
from tests.made_up_tables import make_timestamp, write_tables


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    """Write tables for two users and four movies, and return their directory.

    The predicted scores are 4, 3, 0 and 1 for user 1, and 0, 4, 5 and 1 for user 2.
    """

    def make_factor_rows(leading_factors: dict) -> list[tuple]:
        return [
            (key, [float(x), float(y)] + [0.0] * 13)
            for key, (x, y) in leading_factors.items()
        ]

    events = [
        (1, 20, 5.0),
        (1, 30, 4.0),
        (1, 40, 1.0),
        (2, 30, 4.0),
        (2, 20, 1.0),
        (9, 10, 5.0),
    ]
    feed = [
        (n, make_timestamp(n), movie, user, n, r, None)
        for n, (user, movie, r) in enumerate(events)
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        user_factors=make_factor_rows({1: (1, 0), 2: (0, 1)}),
        item_factors=make_factor_rows({10: (4, 0), 20: (3, 4), 30: (0, 5), 40: (1, 1)}),
        ratings=[(1, 10, 5.0, 0), (1, 30, 4.0, 0), *[(2, 30, 2.0, 0)] * 10],
        rating_feed=feed + feed[:1],
    )


def test_ranking_metrics(spark, small_dir):
    # User 1: recommended 10, 20; relevant 20, 30. User 2: recommended 30, 20; relevant 30.
    rank_2_discount = 1 / math.log2(3)
    ndcg = (rank_2_discount / (1 + rank_2_discount) + 1) / 2
    assert_same_rows(
        monitoring.ranking_metrics(spark, small_dir, k=2), [(2, 1.0, 0.5, 0.75, ndcg)]
    )


def test_error_by_support(spark, small_dir):
    # The errors are 2 on movie 20 and 0 on 40 for user 1, and 1 on 30 and 3 on 20 for user 2.
    expected = [
        ("user", 1, 2, math.sqrt(2), 1.0),
        ("user", 10, 2, math.sqrt(5), 2.0),
        ("item", 0, 3, math.sqrt(13 / 3), 5 / 3),
        ("item", 10, 1, 1.0, 1.0),
    ]
    assert_same_rows(monitoring.error_by_support(spark, small_dir), expected)


def test_rmse_confidence_interval(spark, small_dir):
    # The users' mean squared errors are 2 and 5, so their mean of 3.5 has a standard error of 1.5.
    margin = 1.959963984540054 * 1.5
    expected = (2, 4, math.sqrt(3.5), math.sqrt(3.5 - margin), math.sqrt(3.5 + margin))
    assert_same_rows(monitoring.model_rmse_interval(spark, small_dir), [expected])


def test_top_recommendation_explanations(spark, small_dir):
    # Movie 20 has cosine similarity 0.6 with movie 10 and 0.8 with movie 30.
    # User 2 has no liked movies.
    expected = [(1, 20, 3.0, 30, 0.8), (2, 20, 4.0, None, None)]
    assert_same_rows(serving.explain_top_pick(spark, small_dir), expected)


def test_recommendation_churn(spark, small_dir):
    # User 1's vector updates to (1.6, 0.8), is unchanged, then updates to (1.46, 0.66):
    # the top 2 changes from 10, 20 to 20, 10.
    # User 2's vector updates to (0, 0.5), then to (-0.3, 0.1):
    # the top 2 changes from 30, 20 to 30, 40.
    settings = SgdSettings(penalty=0, step_size=0.1)
    churn_df = monitoring.recommendation_churn(spark, small_dir, k=2, settings=settings)
    assert_same_rows(churn_df, [(0, 1, 1), (1, 1, 0)])


def test_bias_holdout(spark, tmp_path):
    def find_user_with_train_movies(*movies: int) -> int:
        def get_train_movies(user: int) -> tuple:
            return tuple(
                movie
                for movie in (1, 2)
                if naive.uniform(42, "split", user, movie) < 0.8
            )

        return next(user for user in range(1000) if get_train_movies(user) == movies)

    user_a = find_user_with_train_movies(1)
    user_b = find_user_with_train_movies(2)
    cold_start_user = find_user_with_train_movies()
    ratings = [
        (user_a, 1, 5.0, 0),
        (user_b, 2, 1.0, 0),
        (user_a, 2, 4.0, 0),
        (cold_start_user, 1, 2.0, 0),
    ]
    # The global mean is 3, the movie biases are 1 and -1, and user_a's bias is 0.5, so the two
    # holdout ratings are predicted as 2.5 and 4.
    report_df = validation.bias_holdout(
        spark, write_tables(tmp_path, ratings=ratings), damping=1
    )
    assert_same_rows(report_df, [(2, 1.0, math.sqrt((1.5**2 + 2**2) / 2))])


def test_rmse_matches_regression_evaluator(spark, small_dir, data_dir):
    assert_same_rows(
        monitoring.history_rmse(spark, small_dir), [(math.sqrt(91 / 11), 11)]
    )
    catalog = Catalog(spark, data_dir)
    scored_df = scoring.transform(catalog.ratings(), catalog.model())
    expected = (
        RegressionEvaluator(labelCol="rating").evaluate(scored_df),
        scored_df.count(),
    )
    assert_same_rows(monitoring.history_rmse(spark, data_dir), [expected])
