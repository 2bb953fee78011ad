"""Tests for multi-epoch training: early stopping, learning curves and validation."""

import pytest

from latentrec.operators import trials
from latentrec.operators.descent import SgdSettings
from latentrec.operators.factors import explode_model
from latentrec.operators.histories import Histories
from latentrec.plans import validation
from latentrec.sources.model_store import ModelStore
from tests import brute_force as naive
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("min_gain, epochs", [(0.001, 31), (0.02, 31), (0.0, 2)])
def test_early_stopping_saves_best_epoch(spark, data_dir, tmp_path, min_gain, epochs):
    train, test = naive.train_test_split(naive.read_ratings(data_dir))
    models = naive.train_alternating_models(train, epochs)
    rmses = [
        naive.root_mean_square(naive.compute_residuals(test, model)) for model in models
    ]
    last_epoch = next(
        (n for n in range(2, epochs) if rmses[n - 1] - rmses[n] < min_gain), epochs
    )
    best_epoch = min(range(1, last_epoch + 1), key=rmses.__getitem__)

    settings = SgdSettings(passes=epochs)
    report = validation.sgd_early_stopping(
        spark, data_dir, settings=settings, min_gain=min_gain, output_dir=str(tmp_path)
    )
    assert_same_rows(
        report, [(n, rmses[n], n == best_epoch) for n in range(1, last_epoch + 1)]
    )
    saved_factors = ModelStore(spark, str(tmp_path)).latest().factors()
    assert_same_rows(
        explode_model(saved_factors), naive.model_to_rows(models[best_epoch])
    )


def test_early_stopping_stops_when_validation_error_is_null(spark, empty_dir):
    report = validation.sgd_early_stopping(spark, empty_dir)
    assert collect_rows(report) == [(1, None, False), (2, None, False)]


def test_learning_curve_reports_rmse_for_every_pass(spark, any_dir):
    train, test = naive.train_test_split(naive.read_ratings(any_dir))
    expected = [
        (
            n,
            naive.root_mean_square(naive.compute_residuals(train, model)),
            naive.root_mean_square(naive.compute_residuals(test, model)),
        )
        for n, model in enumerate(naive.train_frozen_models(train, 31))
    ]
    assert_same_rows(validation.sgd_learning_curve(spark, any_dir), expected)


def test_learning_curve_limits_passes_per_shuffle(spark, odd_dir, monkeypatch):
    widths = [[]]
    map_blocks = Histories.map_blocks
    release_shuffles = trials.release_shuffles

    def spy_map_blocks(histories, func, schema, own, other, rank, **options):
        if other.source is not None:
            widths[-1].append(rank)
        return map_blocks(histories, func, schema, own, other, rank, **options)

    def spy_release_shuffles(finished):
        widths.append([])
        release_shuffles(finished)

    monkeypatch.setattr(Histories, "map_blocks", spy_map_blocks)
    monkeypatch.setattr(trials, "release_shuffles", spy_release_shuffles)
    curve = validation.sgd_learning_curve(
        spark, odd_dir, settings=SgdSettings(passes=8)
    )
    assert curve.dropna().count() == 9
    assert widths == [[5 * 15], [5 * 15], [2 * 15], []]


def test_joint_sgd_beats_mean_baseline_on_holdout(spark, data_dir):
    train, test = naive.train_test_split(naive.read_ratings(data_dir))
    scorable = naive.filter_known_ids(test, train)
    rows = collect_rows(validation.sgd_joint_holdout(spark, data_dir))

    assert_same_rows([row[:4] for row in rows], scorable)
    assert naive.root_mean_square(
        row[2] - row[4] for row in rows
    ) <= 0.7 * naive.mean_baseline_rmse(scorable, train)


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark, odd_dir):
    ratings = naive.read_ratings(odd_dir)
    expected = []
    for fold in range(3):
        test = [
            r
            for r in ratings
            if int(3 * naive.uniform(42, "split", r.user, r.item)) == fold
        ]
        train = [r for r in ratings if r not in test]
        residuals = naive.compute_residuals(
            test, naive.train_frozen_models(train, 2)[-1]
        )
        expected.append(
            (fold, len(test), len(residuals), naive.root_mean_square(residuals))
        )
    settings = SgdSettings(passes=2)
    report = validation.sgd_cross_validate(spark, odd_dir, settings=settings, n_folds=3)
    assert_same_rows(report, expected)


def test_leave_last_out_ranks_held_out_movie_among_unrated_movies(spark, odd_dir):
    ratings = sorted(naive.read_ratings(odd_dir), key=lambda r: (r.time, r.item))
    rated = {
        r.user: {other.item for other in ratings if other.user == r.user}
        for r in ratings
    }
    held_out = {r.user: r.item for r in ratings if len(rated[r.user]) > 1}
    model = naive.train_frozen_models(
        [r for r in ratings if held_out.get(r.user) != r.item], 2
    )[-1]

    def score_and_rank(user: int, movie: int) -> tuple:
        scores = {
            other: float(model["user"][user] @ y) for other, y in model["item"].items()
        }
        if movie not in scores:
            return user, movie, None, None
        n_better = sum(
            scores[other] > scores[movie] for other in scores.keys() - rated[user]
        )
        return user, movie, scores[movie], 1 + n_better

    report = validation.sgd_leave_last_out(
        spark, odd_dir, settings=SgdSettings(passes=2)
    )
    assert_same_rows(report, [score_and_rank(*pair) for pair in held_out.items()])
