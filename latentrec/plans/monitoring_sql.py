"""DuckDB reference queries for the monitoring jobs."""

from latentrec.plans.common_sql import (
    RMSE,
    WITH_CLEAN_TABLES,
    top_ten_recommendations,
    sgd_factors,
    dot,
    union_both_sides,
    scored_pairs,
)

HISTORICAL_RMSE = f"""{WITH_CLEAN_TABLES}
SELECT {RMSE} AS rmse, count(prediction) AS n_scored FROM {scored_pairs("valid")}
"""

FEED_RMSE = f"""{WITH_CLEAN_TABLES}
SELECT count(*) AS n_events, count(prediction) AS n_scored, {RMSE} AS rmse FROM {scored_pairs("events")}
"""

FEED_RMSE_CONFIDENCE_INTERVAL = f"""{WITH_CLEAN_TABLES},
squares AS (
    SELECT user_id, (rating - prediction) ^ 2 AS square, avg(square) OVER () AS mean
    FROM {scored_pairs("events")} WHERE prediction IS NOT NULL),
totals AS (
    SELECT count(*) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_scored, max(mean) AS mean,
        1.959963984540054 * sqrt(sum(excess ^ 2) * n_users / nullif(n_users - 1, 0)) / n_scored
            AS margin
    FROM (
        SELECT mean, count(*) AS n, sum(square - mean) AS excess
        FROM squares GROUP BY user_id, mean))
SELECT n_users, n_scored, sqrt(mean) AS rmse, sqrt(if(margin > mean, 0, mean - margin)) AS rmse_low,
    sqrt(mean + margin) AS rmse_high
FROM totals
"""

ERROR_BY_SUPPORT = WITH_CLEAN_TABLES + union_both_sides(lambda side, key, _: f"""
    SELECT '{side}' AS side, coalesce(10 ^ floor(log10(support + 0.5)), 0)::BIGINT AS min_support,
        count(*) AS n_scored, {RMSE} AS rmse, avg(abs(rating - prediction)) AS mae
    FROM {scored_pairs("events")}
    LEFT JOIN (SELECT {key}, count(*) AS support FROM valid GROUP BY ALL) USING ({key})
    WHERE prediction IS NOT NULL
    GROUP BY min_support""")

CALIBRATION_BINS = f"""{WITH_CLEAN_TABLES}
SELECT floor(2 * prediction)::BIGINT AS band_no, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {RMSE} AS rmse
FROM {scored_pairs("events")} WHERE prediction IS NOT NULL
GROUP BY band_no
"""

REGULARIZED_LOSS = f"""{WITH_CLEAN_TABLES}
SELECT *, squared_error + penalty AS loss
FROM (
    SELECT count(*) AS n_ratings,
        coalesce(sum((rating - {dot("u.factors", "i.factors")}) ^ 2), 0) AS squared_error,
        coalesce(sum(0.1 * ({dot("u.factors", "u.factors")} + {dot("i.factors", "i.factors")})), 0)
            AS penalty
    FROM valid JOIN users AS u USING (user_id) JOIN items AS i USING (movie_id))
"""

RANKING_METRICS = f"""{WITH_CLEAN_TABLES},
per_user AS (
    SELECT count(*) AS n_liked, count(pos) AS n_hits, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, movie_id FROM events WHERE rating >= 4)
    JOIN users USING (user_id)
    LEFT JOIN {top_ten_recommendations("user")} USING (user_id, movie_id)
    GROUP BY user_id)
SELECT count(*) AS n_users, avg(sign(n_hits)) AS hit_rate, avg(n_hits / 10) AS precision_at_10,
    avg(n_hits / n_liked) AS recall_at_10,
    avg(gain / list_sum(list_transform(range(least(n_liked, 10)), lambda n: 1 / log2(n + 2))))
        AS ndcg_at_10
FROM per_user
"""

ITEM_EXPOSURE = f"""{WITH_CLEAN_TABLES}
SELECT movie_id, count(pos) AS n_lists, count(pos) FILTER (pos = 1) AS n_first,
    avg(pos) AS mean_pos,
    (SELECT count(*) FROM valid WHERE valid.movie_id = items.movie_id) AS n_ratings
FROM items LEFT JOIN {top_ten_recommendations("user")} USING (movie_id)
GROUP BY movie_id
"""

RECOMMENDATION_CHURN = f"""{WITH_CLEAN_TABLES},
moved AS MATERIALIZED {sgd_factors("user", "events", "users", "items", passes=1)},
old_lists AS (
    SELECT user_id, list(movie_id ORDER BY pos) AS was FROM {top_ten_recommendations("user")} GROUP BY user_id),
new_lists AS (
    SELECT user_id, list(movie_id ORDER BY pos) AS now
    FROM {top_ten_recommendations("user", users="moved")} GROUP BY user_id)
SELECT len(now) - len(list_intersect(now, was)) AS n_new_movies, count(*) AS n_users,
    count(*) FILTER (now[1] != was[1]) AS n_new_leaders
FROM new_lists JOIN old_lists USING (user_id)
GROUP BY n_new_movies
"""
