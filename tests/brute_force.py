"""Naive, row-by-row reference implementations of the library's algorithms, without Spark."""

import math
from collections import defaultdict
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Rating(NamedTuple):
    user: int
    item: int
    stars: float
    time: int


OPPOSITE_SIDE = {"user": "item", "item": "user"}


def _parse_valid_ratings(rows) -> list[Rating]:
    ratings = (
        Rating(r["user_id"], r["movie_id"], r["rating"], r["rated_at"]) for r in rows
    )
    return [r for r in ratings if None not in r and math.isfinite(r.stars)]


def read_ratings(data_dir: str) -> list[Rating]:
    return _parse_valid_ratings(
        pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()
    )


def read_events(data_dir: str) -> list[Rating]:
    rows = pq.read_table(f"{data_dir}/rating_feed.parquet").to_pylist()
    return _parse_valid_ratings({row["event_id"]: row for row in rows}.values())


def read_model(data_dir: str) -> dict[str, dict]:
    def read_valid_vectors(side: str) -> dict:
        rows = map(
            dict.values, pq.read_table(f"{data_dir}/{side}_factors.parquet").to_pylist()
        )
        vectors = {key: np.array(vector or [], float) for key, vector in rows}
        return {
            key: v
            for key, v in vectors.items()
            if len(v) == 15 and np.isfinite(v).all()
        }

    return {side: read_valid_vectors(side) for side in OPPOSITE_SIDE}


def uniform(*parts) -> float:
    return int(md5(":".join(map(str, parts)).encode()).hexdigest()[:8], 16) / 2**32


def between(ratings: list[Rating], low: float, high: float) -> list[Rating]:
    return [r for r in ratings if low <= uniform(42, "split", r.user, r.item) < high]


def train_test_split(ratings: list[Rating]) -> tuple[list[Rating], list[Rating]]:
    return between(ratings, 0, 0.8), between(ratings, 0.8, 1)


def filter_known_ids(ratings: list[Rating], train: list[Rating]) -> list[Rating]:
    users = {r.user for r in train}
    items = {r.item for r in train}
    return [r for r in ratings if r.user in users and r.item in items]


def init_model(
    ratings: list[Rating], rank: int = 15, seed: int = 42
) -> dict[str, dict]:
    return {
        side: {
            key: np.array([uniform(seed, side, key, k) for k in range(rank)])
            for key in {getattr(r, side) for r in ratings}
        }
        for side in OPPOSITE_SIDE
    }


def run_sgd_pass(
    ratings, side: str, vectors: dict, other: dict, penalty=0.1, step_size=0.01
) -> dict:
    updated = dict(vectors)
    for r in sorted(
        ratings, key=lambda r: (r.time, getattr(r, OPPOSITE_SIDE[side]), r.stars)
    ):
        x = updated[getattr(r, side)]
        y = other[getattr(r, OPPOSITE_SIDE[side])]
        updated[getattr(r, side)] = x + step_size * (
            (r.stars - x @ y) * y - penalty * x
        )
    return updated


def train_frozen_models(
    ratings: list[Rating], passes: int, rank=15, seed=42, **sgd_params
) -> list[dict]:
    """Return the models after 0, 1, ... ``passes`` SGD passes against the fixed initial vectors."""
    initial = init_model(ratings, rank, seed)
    models = [initial]
    for _ in range(passes):
        models.append(
            {
                s: run_sgd_pass(
                    ratings, s, models[-1][s], initial[OPPOSITE_SIDE[s]], **sgd_params
                )
                for s in OPPOSITE_SIDE
            }
        )
    return models


def train_alternating_models(ratings: list[Rating], epochs: int) -> list[dict]:
    """Return the models after 0, 1, ... ``epochs`` epochs of alternating SGD."""
    models = [init_model(ratings)]
    for _ in range(epochs):
        users = run_sgd_pass(ratings, "user", models[-1]["user"], models[-1]["item"])
        models.append(
            {
                "user": users,
                "item": run_sgd_pass(ratings, "item", models[-1]["item"], users),
            }
        )
    return models


def compute_residuals(
    ratings: list[Rating], model: dict, keep_zero: bool = False
) -> list[float]:
    scorable = [
        r for r in ratings if r.user in model["user"] and r.item in model["item"]
    ]
    scores = ((r, model["user"][r.user] @ model["item"][r.item]) for r in scorable)
    return [float(r.stars - score) for r, score in scores if keep_zero or score != 0]


def root_mean_square(values) -> float | None:
    values = list(values)
    return (
        math.sqrt(sum(value**2 for value in values) / len(values)) if values else None
    )


def mean_baseline_rmse(test: list[Rating], train: list[Rating]) -> float:
    mean = sum(r.stars for r in train) / len(train)
    return root_mean_square(r.stars - mean for r in test)


def model_to_rows(model: dict) -> list[tuple]:
    return [
        (side, key, k, float(value))
        for side, vectors in model.items()
        for key, vector in vectors.items()
        for k, value in enumerate(vector)
    ]


def rows_to_model(component_rows: list[tuple]) -> dict[str, dict]:
    vectors = {side: defaultdict(list) for side in OPPOSITE_SIDE}
    for side, key, _, value, *_ in sorted(component_rows):
        vectors[side][key].append(value)
    return {
        side: {key: np.array(v) for key, v in vectors[side].items()}
        for side in OPPOSITE_SIDE
    }


def build_normal_equations(
    ratings, side: str, other: dict, penalty: float = 0.1
) -> dict:
    """Return ``(A, b, n_ratings)`` per id, using only ratings whose counterpart is in ``other``."""
    histories = defaultdict(list)
    for r in ratings:
        if getattr(r, OPPOSITE_SIDE[side]) in other:
            histories[getattr(r, side)].append(
                [*other[getattr(r, OPPOSITE_SIDE[side])], r.stars]
            )
    systems = {}
    for key, history in histories.items():
        y = np.array(history)[:, :-1]
        targets = np.array(history)[:, -1]
        systems[key] = (
            y.T @ y + penalty * len(y) * np.eye(y.shape[1]),
            y.T @ targets,
            len(y),
        )
    return systems


def solve_nonnegative(
    a: np.ndarray, b: np.ndarray, n_iterations: int = 2000
) -> np.ndarray:
    """Solve a batch of normal equations subject to ``x >= 0`` using coordinate descent."""
    x = np.zeros_like(b)
    for _ in range(n_iterations):
        for k in range(b.shape[1]):
            x[:, k] = np.maximum(
                0, x[:, k] + (b[:, k] - (a[:, k] * x).sum(axis=1)) / a[:, k, k]
            )
    return x


def find_connected_components(edges) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
