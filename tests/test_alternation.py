"""Tests for alternating SGD: shuffle volume per epoch and independence from block partitioning."""

import random
import tracemalloc

import numpy as np
import pytest

from latentrec.operators.descent import SgdSettings, affine_maps
from latentrec.operators.exchange import Layout
from latentrec.operators.factors import explode_model
from latentrec.plans import validation
from latentrec.session import MAX_GROUP_ROWS
from latentrec.sources.model_store import ModelStore
from tests import brute_force as naive
from tests.compare import assert_same_rows, collect_rows
from tests.made_up_tables import write_tables


def make_skewed_ratings(count: int) -> list[naive.Rating]:
    rng = random.Random(count)

    def sample_id() -> int:
        return rng.choice(
            [0, rng.randrange(-3, 3), rng.randrange(-200, 200) * 2**54 + 1]
        )

    rows = (
        (sample_id(), sample_id(), rng.uniform(1, 5), rng.randrange(50))
        for _ in range(count)
    )
    return [naive.Rating(*row) for row in rows]


@pytest.fixture
def trips_per_epoch(spark, tmp_path, monkeypatch):
    """Return a function that counts a job's shuffles per vector for each additional epoch.

    Assumes that users and items each fit in a single block.
    """
    n_users = 30
    n_movies = 10
    shuffled_bytes = []
    original_send = Layout.send
    ratings = [
        (user, movie, 5.0, 0) for user in range(n_users) for movie in range(n_movies)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)

    def send_and_record_bytes(layout, df):
        if "values" in df.columns:
            shuffled_bytes[-1] += df.selectExpr(
                "zeroifnull(sum(length(values)))"
            ).first()[0]
        return original_send(layout, df)

    def count_shuffles(job) -> float:
        for epochs in (1, 2):
            shuffled_bytes.append(0)
            job(spark, data_dir, settings=SgdSettings(passes=epochs))
        return (shuffled_bytes[1] - shuffled_bytes[0]) / (
            8 * SgdSettings.rank * (n_users + n_movies)
        )

    monkeypatch.setattr(Layout, "send", send_and_record_bytes)
    return count_shuffles


def test_early_stopping_evaluation_adds_no_vector_shuffles(trips_per_epoch):
    assert trips_per_epoch(validation.sgd_early_stopping) == 2


def test_training_excludes_holdout_and_scoring_skips_cold_start_ids(
    spark, configure, tmp_path
):
    configure({MAX_GROUP_ROWS: 12})
    train, test = naive.train_test_split(make_skewed_ratings(600))
    test += naive.between(
        [naive.Rating(7, movie % 20, 3.0, 0) for movie in range(800)], 0.8, 1
    )
    # Training moves predictions away from the holdout ratings, so the best epoch is not the last.
    train, test = [r._replace(stars=9.0) for r in train], [
        r._replace(stars=1.0) for r in test
    ]
    data_dir = write_tables(tmp_path, ratings=train + test)
    model_dir = str(tmp_path / "best")
    report_df = validation.sgd_early_stopping(spark, data_dir, output_dir=model_dir)

    models = naive.train_alternating_models(train, 5)
    errors = [
        naive.root_mean_square(naive.compute_residuals(test, model)) for model in models
    ]
    best_epoch = next(n for n in range(1, 5) if errors[n + 1] > errors[n])
    assert_same_rows(
        report_df, [(n, errors[n], n == best_epoch) for n in range(1, best_epoch + 2)]
    )
    saved_model = ModelStore(spark, model_dir).latest().factors()
    assert_same_rows(
        explode_model(saved_model), naive.model_to_rows(models[best_epoch])
    )


def test_rmse_is_null_when_all_ratings_are_held_out(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=naive.between(make_skewed_ratings(100), 0.8, 1)
    )
    report_df = validation.sgd_early_stopping(spark, data_dir)
    assert collect_rows(report_df) == [(1, None, False), (2, None, False)]


def test_affine_maps_bounds_peak_memory_for_long_history():
    y = np.random.default_rng(0).random((200_000, 15))
    ratings = np.full(200_000, 3.0)
    tracemalloc.start()
    try:
        affine_maps(y, ratings, np.array([len(y)]), SgdSettings())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < y.nbytes / 3
