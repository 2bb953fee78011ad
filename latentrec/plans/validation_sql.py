"""DuckDB reference queries for the validation jobs."""

from itertools import product

from latentrec.plans.common_sql import (
    RMSE,
    WITH_CLEAN_TABLES,
    dot,
    scored_pairs,
    scored_after_training,
    trained_factors,
)


def _build_mean_baseline_sql(predictor: str, key: str) -> str:
    return f"""
    SELECT '{predictor}', count(*), count(*) - count(mean), {RMSE}
    FROM (
        SELECT rating, mean, coalesce(mean, (SELECT avg(rating) FROM train)) AS prediction
        FROM test LEFT JOIN (SELECT {key}, avg(rating) AS mean FROM train GROUP BY ALL)
        USING ({key}))"""


BASELINE_RMSE = f"""{WITH_CLEAN_TABLES}
SELECT 'global_mean' AS predictor, count(*) AS n_test, 0::BIGINT AS n_fallback, {RMSE} AS rmse
FROM (SELECT rating, (SELECT avg(rating) FROM train) AS prediction FROM test)
UNION ALL {_build_mean_baseline_sql("user_mean", "user_id")}
UNION ALL {_build_mean_baseline_sql("movie_mean", "movie_id")}
"""

BIAS_MODEL_RMSE = f"""{WITH_CLEAN_TABLES},
centred AS (SELECT *, rating - (SELECT avg(rating) FROM train) AS residual FROM drawn),
movie_biases AS (
    SELECT movie_id, sum(residual) / (count(*) + 5) AS movie_bias
    FROM centred WHERE draw < 0.8 GROUP BY movie_id),
user_biases AS (
    SELECT user_id, sum(residual - movie_bias) / (count(*) + 5) AS user_bias
    FROM centred JOIN movie_biases USING (movie_id) WHERE draw < 0.8 GROUP BY user_id)
SELECT count(*) AS n_test, sqrt(avg(residual ^ 2)) AS mean_rmse,
    sqrt(avg((residual - coalesce(movie_bias, 0) - coalesce(user_bias, 0)) ^ 2)) AS rmse
FROM centred LEFT JOIN movie_biases USING (movie_id) LEFT JOIN user_biases USING (user_id)
WHERE draw >= 0.8
"""

COLD_START_BREAKDOWN = f"""{WITH_CLEAN_TABLES}
SELECT user_known, movie_known, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, count(*) / (SELECT count(*) FROM test) AS test_share
FROM (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
        movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM test)
GROUP BY user_known, movie_known
"""

TEMPORAL_HOLDOUT_RMSE = f"""{WITH_CLEAN_TABLES},
boundary AS (
    SELECT min(rated_at) FROM (
        SELECT rated_at FROM valid
        QUALIFY 5 * count(*) OVER (ORDER BY rated_at) >= 4 * count(*) OVER ())),
early AS (FROM valid WHERE rated_at <= (FROM boundary)),
late AS (FROM valid WHERE rated_at > (FROM boundary))
SELECT (FROM boundary) AS cutoff, (SELECT count(*) FROM early) AS n_train, count(*) AS n_test,
    count(prediction) AS n_scored, {RMSE} AS rmse
FROM {scored_after_training("late", "early")}
"""

LEAVE_LAST_OUT_RANKS = f"""{WITH_CLEAN_TABLES},
hidden AS (
    SELECT user_id, last(movie_id ORDER BY rated_at, movie_id) AS movie_id
    FROM valid GROUP BY user_id HAVING count(DISTINCT movie_id) > 1),
shown AS (FROM valid ANTI JOIN hidden USING (user_id, movie_id)),
trained_users AS MATERIALIZED {trained_factors("user", "shown")},
trained_items AS MATERIALIZED {trained_factors("item", "shown")},
unrated AS (
    SELECT user_id, movie_id, rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS pos
    FROM (
        SELECT user_id, movie_id, {dot("u.factors", "i.factors")} AS score
        FROM trained_users AS u, trained_items AS i)
    ANTI JOIN shown USING (user_id, movie_id))
SELECT user_id, movie_id, score, pos
FROM {scored_pairs("hidden", "trained_users", "trained_items")}
LEFT JOIN unrated USING (user_id, movie_id)
"""


def _build_fold_rmse_sql(fold_no: int) -> str:
    test_sql, train_sql = (
        f"(FROM drawn WHERE floor(5 * draw) {op} {fold_no})" for op in ("=", "!=")
    )
    return f"""
    SELECT {fold_no} AS fold_no, count(*) AS n_test, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM {scored_after_training(test_sql, train_sql)}"""


CROSS_VALIDATION_RMSE = WITH_CLEAN_TABLES + " UNION ALL ".join(
    map(_build_fold_rmse_sql, range(5))
)


def _build_grid_point_rmse_sql(
    setting_no: int, rank: int, penalty: float, step_size: float
) -> str:
    params = {"rank": rank, "penalty": penalty, "step_size": step_size}
    return f"""
    SELECT {setting_no} AS setting_no, {rank} AS n_factors, {penalty}::DOUBLE AS penalty,
        {step_size}::DOUBLE AS step_size, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM {scored_after_training("test", "train", **params)}"""


_PARAM_GRID = enumerate(product((8, 15), (0.02, 0.1), (0.005, 0.01)), start=1)

GRID_SEARCH_RMSE = f"""{WITH_CLEAN_TABLES}
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, setting_no) = 1 AS is_best
FROM ({" UNION ALL ".join(_build_grid_point_rmse_sql(setting_no, *params) for setting_no, params in _PARAM_GRID)})
"""
