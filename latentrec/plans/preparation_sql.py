"""DuckDB reference queries for the preparation jobs."""

from latentrec.plans.common_sql import (
    COMPONENTS,
    WITH_CLEAN_TABLES,
    dot,
    union_both_sides,
    seeded_table,
)

MATRIX_PROFILE = f"""{WITH_CLEAN_TABLES}
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_valid,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT (user_id, movie_id)) AS n_pairs,
    n_pairs / nullif(n_users * n_movies, 0) AS density,
    avg(rating) AS mean_rating, stddev_pop(rating) AS sd_rating,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM valid GROUP BY user_id)) AS longest_user,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM valid GROUP BY movie_id)) AS longest_item
FROM valid
"""

SPLIT_RATINGS = f"""{WITH_CLEAN_TABLES}
SELECT user_id, movie_id, rating, rated_at, if(draw < 0.8, 'train', 'test') AS split_name FROM drawn
"""

ENTITIES = WITH_CLEAN_TABLES + union_both_sides(lambda side, key, other_key: f"""
    SELECT '{side}' AS side, {key} AS entity_id, count(*) AS n_ratings,
        count(DISTINCT {other_key}) AS n_counterparts
    FROM valid GROUP BY {key}""")

SMALLEST_IDS = WITH_CLEAN_TABLES + union_both_sides(
    lambda side, key, _: f"""
    SELECT DISTINCT '{side}' AS side, {key} AS entity_id FROM valid ORDER BY entity_id LIMIT 3"""
)

INITIAL_COMPONENTS = WITH_CLEAN_TABLES + union_both_sides(
    lambda side, key, _: f"""
    SELECT '{side}' AS side, {key} AS entity_id, {COMPONENTS} FROM {seeded_table(side, "valid")}"""
)

INITIAL_USER_VECTORS = f"{WITH_CLEAN_TABLES} FROM {seeded_table('user', 'valid')}"

INITIAL_ITEM_VECTORS = f"{WITH_CLEAN_TABLES} FROM {seeded_table('item', 'valid')}"

RATINGS_WITH_VECTORS = f"""{WITH_CLEAN_TABLES}
SELECT user_id, movie_id, rating, users.factors AS user_vector, items.factors AS item_vector
FROM valid JOIN users USING (user_id) JOIN items USING (movie_id)
"""


def _build_histories_sql(key: str, other_key: str, other_side: str) -> str:
    return f"""{WITH_CLEAN_TABLES}
    SELECT {key}, row_number() OVER (history ORDER BY rated_at, {other_key}, rating) AS pos,
        count(*) OVER history AS history_len, {other_key}, rating, rated_at,
        {other_side}s.factors AS {other_side}_vector
    FROM valid JOIN users USING (user_id) JOIN items USING (movie_id)
    WINDOW history AS (PARTITION BY {key})"""


USER_HISTORIES = _build_histories_sql("user_id", "movie_id", "item")

ITEM_HISTORIES = _build_histories_sql("movie_id", "user_id", "user")

VECTOR_STATUS_COUNTS = WITH_CLEAN_TABLES + union_both_sides(lambda side, key, _: f"""
    SELECT '{side}' AS side, verdict, count(*) AS n_vectors, avg(norm) AS mean_norm,
        max(norm) AS max_norm
    FROM (
        SELECT sqrt({dot("usable.factors", "usable.factors")}) AS norm,
            CASE WHEN stored.factors IS NULL THEN 'missing'
                WHEN len(stored.factors) != 15 THEN 'wrong_length'
                WHEN usable.factors IS NULL THEN 'not_finite'
                WHEN list_min(usable.factors) = 0 AND list_max(usable.factors) = 0 THEN 'zero'
                ELSE 'ok' END AS verdict
        FROM {side}_factors AS stored LEFT JOIN {side}s AS usable USING ({key}))
    GROUP BY verdict""")
