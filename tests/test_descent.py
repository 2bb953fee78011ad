"""Tests for the SGD update: hand-computed values, update order and histories of any length."""

import random

import pytest
from latentrec.operators.descent import SgdSettings
from latentrec.schema import Factors
from tests import brute_force as naive
from tests.compare import collect_rows

RATINGS = [(1, 10, 4.0, 100), (1, 20, 2.0, 200), (2, 10, 3.0, 300)]


def make_simple_settings(epochs: int) -> SgdSettings:
    return SgdSettings(rank=2, passes=epochs, penalty=0.5, step_size=0.25)


def collect_vectors(model: Factors) -> dict[int, list[float]]:
    return dict(collect_rows(model.users) + collect_rows(model.items))


def reference_sgd_rows(ratings: list[naive.Rating]) -> list[tuple]:
    model = naive.init_model(ratings)
    for user, item, rating, _ in ratings:
        p, q = model["user"][user], model["item"][item]
        model["user"][user] = p + 0.01 * ((rating - p @ q) * q - 0.1 * p)
        model["item"][item] = q + 0.01 * ((rating - p @ q) * p - 0.1 * q)
    return naive.model_to_rows(model)


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"passes": 0}, {"penalty": -1}, {"step_size": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        SgdSettings(**wrong)
