"""DuckDB reference queries for the serving jobs."""

from latentrec.plans.common_sql import (
    WITH_CLEAN_TABLES,
    top_ten_recommendations,
    sgd_factors,
    dot,
    scored_pairs,
)

REQUESTS_WITH_VECTORS = f"""{WITH_CLEAN_TABLES}
SELECT score_requests.*, users.factors AS user_vector, items.factors AS item_vector
FROM score_requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (movie_id)
"""

ALL_REQUESTS_SCORED = f"""{WITH_CLEAN_TABLES}
SELECT * EXCLUDE (score, prediction),
    coalesce(user_id IN (SELECT user_id FROM users), false) AS user_known,
    coalesce(movie_id IN (SELECT movie_id FROM items), false) AS movie_known,
    coalesce(score, 0) AS prediction
FROM {scored_pairs("score_requests")}
"""

KNOWN_REQUESTS_SCORED = f"""{WITH_CLEAN_TABLES}
SELECT * EXCLUDE (score) FROM {scored_pairs("score_requests")} WHERE prediction IS NOT NULL
"""

PREDICTIONS_WITH_FALLBACK = f"""{WITH_CLEAN_TABLES}
SELECT request_id, user_id, movie_id,
    CASE WHEN score IS NOT NULL THEN 'model' WHEN movie_mean IS NOT NULL THEN 'movie_mean'
        WHEN user_mean IS NOT NULL THEN 'user_mean' WHEN global_mean IS NOT NULL THEN 'global_mean'
        END AS basis,
    coalesce(score, movie_mean, user_mean, global_mean) AS prediction
FROM (SELECT *, (SELECT avg(rating) FROM valid) AS global_mean FROM {scored_pairs("score_requests")})
LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM valid GROUP BY ALL) USING (movie_id)
LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM valid GROUP BY ALL) USING (user_id)
"""

RANKED_CANDIDATES = f"""{WITH_CLEAN_TABLES}
SELECT request_id, user_id, movie_id, score,
    row_number() OVER (PARTITION BY request_id, user_id ORDER BY score DESC, movie_id)::INT AS pos
FROM {scored_pairs("(SELECT DISTINCT request_id, user_id, movie_id FROM score_requests)")}
WHERE score IS NOT NULL
"""

TOP_MOVIES_PER_USER = f"{WITH_CLEAN_TABLES} FROM {top_ten_recommendations('user')}"

TOP_USERS_PER_MOVIE = f"{WITH_CLEAN_TABLES} FROM {top_ten_recommendations('item')}"

TOP_MOVIES_FOR_TARGET_USERS = (
    f"{TOP_MOVIES_PER_USER} WHERE user_id IN (SELECT user_id FROM target_users)"
)

TOP_USERS_FOR_TARGET_MOVIES = (
    f"{TOP_USERS_PER_MOVIE} WHERE movie_id IN (SELECT movie_id FROM target_movies)"
)

_UNRATED_FILTER = (
    "NOT EXISTS (FROM valid WHERE user_id = pair.user_id AND movie_id = pair.movie_id)"
)

TOP_UNRATED_MOVIES = (
    f"{WITH_CLEAN_TABLES} FROM {top_ten_recommendations('user', where=_UNRATED_FILTER)}"
)

_ITEMS_WITH_NORM = (
    f"(SELECT *, sqrt({dot('factors', 'factors')}) AS norm FROM items WHERE norm > 0)"
)

EXPLAINED_RECOMMENDATIONS = f"""{WITH_CLEAN_TABLES},
picks AS (SELECT user_id, movie_id, score FROM {top_ten_recommendations("user", where=_UNRATED_FILTER)} WHERE pos = 1),
reasons AS (
    SELECT user_id, b.movie_id AS because_of,
        {dot("a.factors", "b.factors")} / (a.norm * b.norm) AS similarity
    FROM picks JOIN valid USING (user_id)
    JOIN {_ITEMS_WITH_NORM} AS a ON a.movie_id = picks.movie_id
    JOIN {_ITEMS_WITH_NORM} AS b ON b.movie_id = valid.movie_id
    WHERE rating >= 4
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, because_of) = 1)
FROM picks LEFT JOIN reasons USING (user_id)
"""

REFRESHED_RECOMMENDATIONS = f"""{WITH_CLEAN_TABLES},
moved AS MATERIALIZED {sgd_factors("user", "events", "users", "items", passes=1)}
SELECT *, true AS refreshed FROM {top_ten_recommendations("user", users="moved")}
UNION ALL
SELECT *, false FROM {top_ten_recommendations("user", users="(FROM users ANTI JOIN moved USING (user_id))")}
"""

SIMILAR_MOVIES = f"""{WITH_CLEAN_TABLES},
sized AS {_ITEMS_WITH_NORM}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id)::INT AS pos,
    other_id, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS other_id,
        {dot("a.factors", "b.factors")} / (a.norm * b.norm) AS similarity
    FROM sized AS a JOIN sized AS b ON a.movie_id != b.movie_id)
QUALIFY pos <= 10
"""
