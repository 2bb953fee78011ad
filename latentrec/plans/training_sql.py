"""DuckDB reference queries for the SGD training jobs."""

from latentrec.plans.common_sql import (
    COMPONENTS,
    OTHER_SIDE,
    WITH_CLEAN_TABLES,
    sgd_factors,
    union_both_sides,
    scored_after_training,
    seeded_table,
    trained_factors,
)

TRAINED_COMPONENTS = WITH_CLEAN_TABLES + union_both_sides(
    lambda side, key, _: f"""
    SELECT '{side}' AS side, {key} AS entity_id, {COMPONENTS} FROM {trained_factors(side, "valid")}"""
)

REQUESTS_SCORED_AFTER_TRAINING = f"""{WITH_CLEAN_TABLES}
SELECT * EXCLUDE (score) FROM {scored_after_training("score_requests", "valid")}
WHERE prediction IS NOT NULL
"""

USERS_AFTER_ONE_PASS = f"""{WITH_CLEAN_TABLES}
SELECT user_id, {COMPONENTS}, n_steps FROM {sgd_factors("user", "valid", "users", "items", passes=1)}
"""

ITEMS_AFTER_ONE_PASS = f"""{WITH_CLEAN_TABLES}
SELECT movie_id, {COMPONENTS}, n_steps FROM {sgd_factors("item", "valid", "items", "users", passes=1)}
"""

REFITTED_COMPONENTS = WITH_CLEAN_TABLES + union_both_sides(lambda side, key, _: f"""
    SELECT '{side}' AS side, {key} AS entity_id, {COMPONENTS},
        {key} IN (SELECT {key} FROM events) AS refitted
    FROM {trained_factors(side, "valid_and_events")}""")


def _build_warm_start_init_sql(side: str, key: str) -> str:
    return f"""(
        SELECT {key}, coalesce(stored.factors, seeded.factors) AS factors
        FROM {seeded_table(side, "events")} AS seeded LEFT JOIN {side}s AS stored USING ({key}))"""


def _build_warm_start_components_sql(side: str, key: str, other_key: str) -> str:
    init_sql = _build_warm_start_init_sql(side, key)
    other_init_sql = _build_warm_start_init_sql(OTHER_SIDE[side], other_key)
    return f"""
    SELECT '{side}' AS side, {key} AS entity_id, {COMPONENTS}, change_kind
    FROM (
        SELECT {key}, coalesce(moved.factors, stored.factors) AS factors,
            CASE WHEN stored.factors IS NULL THEN 'inserted' WHEN moved.factors IS NULL THEN 'kept'
                ELSE 'updated' END AS change_kind
        FROM {sgd_factors(side, "events", init_sql, other_init_sql)} AS moved
        FULL JOIN {side}s AS stored USING ({key}))"""


WARM_STARTED_COMPONENTS = WITH_CLEAN_TABLES + union_both_sides(
    _build_warm_start_components_sql
)
