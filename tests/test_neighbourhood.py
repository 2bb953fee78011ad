"""Check item-based collaborative filtering and k-core filtering against brute-force results."""

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest
from latentrec.plans import preparation, validation
from tests import brute_force as naive
from tests.compare import assert_same_rows
from tests.made_up_tables import write_tables


def test_predictions_match_dense_similarity_matrix_reference(spark, any_dir):
    train, test = naive.train_test_split(naive.read_ratings(any_dir))
    movie_ratings = defaultdict(list)
    pair_ratings = defaultdict(list)
    for r in train:
        movie_ratings[r.item].append(r.stars)
        pair_ratings[r.user, r.item].append(r.stars)
    row_idx = {user: n for n, user in enumerate({r.user for r in train})}
    col_idx = {movie: n for n, movie in enumerate(movie_ratings)}
    deviations, is_rated = np.zeros((2, len(row_idx), len(col_idx)))
    for (user, movie), stars in pair_ratings.items():
        deviations[row_idx[user], col_idx[movie]] = np.mean(stars) - np.mean(
            movie_ratings[movie]
        )
        is_rated[row_idx[user], col_idx[movie]] = 1
    norms = np.linalg.norm(deviations, axis=0)
    similarities = (deviations.T @ deviations).clip(0) / (10 + np.outer(norms, norms))

    def predict(r: naive.Rating) -> float:
        weights = similarities[col_idx[r.item]] * is_rated[row_idx[r.user]]
        offset = weights @ deviations[row_idx[r.user]] / (0.01 + weights.sum())
        return float(np.mean(movie_ratings[r.item]) + offset)

    expected = [(*r, predict(r)) for r in naive.filter_known_ids(test, train)]
    assert_same_rows(validation.neighbourhood_predict(spark, any_dir), expected)


def test_dense_core_matches_sequential_pruning(spark, any_dir):
    ratings = naive.read_ratings(any_dir)
    edges = {(("user", r.user), ("item", r.item)) for r in ratings}
    while (
        edges and (min_degree_entry := Counter(chain(*edges)).most_common()[-1])[1] < 5
    ):
        edges = {edge for edge in edges if min_degree_entry[0] not in edge}

    expected = [r for r in ratings if (("user", r.user), ("item", r.item)) in edges]
    assert_same_rows(preparation.ratings_dense_core(spark, any_dir), expected)


@pytest.mark.parametrize("min_users, core_stays", [(2, True), (3, False)])
def test_pruning_cascades_and_counts_distinct_pairs(
    spark, tmp_path, min_users, core_stays
):
    core_ratings = [(user, movie, 3.0, 0) for user in (0, 1) for movie in (0, 1)] * 2
    chain_ratings = [(1, 2, 3.0, 0), (2, 2, 3.0, 0), (2, 3, 3.0, 0), (2, 3, 4.0, 1)]
    data_dir = write_tables(tmp_path, ratings=core_ratings + chain_ratings)
    core_df = preparation.ratings_dense_core(
        spark, data_dir, min_movies=2, min_users=min_users
    )
    assert_same_rows(core_df, core_ratings * core_stays)
