"""DuckDB reference queries for the loading jobs."""

from latentrec.plans.common_sql import WITH_CLEAN_TABLES

PARSED_LINES = f"""{WITH_CLEAN_TABLES}
SELECT line_id, failed_check, user_id, movie_id, rating, rated_at
FROM checked_lines WHERE failed_check IS NULL
UNION ALL
SELECT line_id, failed_check, NULL, NULL, NULL, NULL
FROM checked_lines WHERE failed_check IS NOT NULL
"""

FILE_MANIFEST = f"""{WITH_CLEAN_TABLES}
SELECT file_name, count(*) AS n_lines, count(failed_check) AS n_bad, n_bad = 0 AS loaded,
    CASE WHEN n_bad = 0 THEN sum(rating) END AS rating_sum
FROM checked_lines GROUP BY file_name
"""

CONFORMED_FEED = """
SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at
FROM rating_feed
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
"""

CURRENT_RATINGS = f"""{WITH_CLEAN_TABLES}
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN in_history THEN 'kept' WHEN bool_or(in_history) OVER pair THEN 'updated'
        ELSE 'inserted' END AS change_kind
FROM (SELECT *, true AS in_history FROM valid
    UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM events)
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating DESC, in_history DESC) = 1
"""
