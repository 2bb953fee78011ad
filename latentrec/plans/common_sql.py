"""Shared DuckDB SQL fragments for simple, unoptimized reference implementations of the jobs.

Queries assume each table is registered as a view of the same name and use default job parameters.
"""

_VALID_RATING_PREDICATE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)"
_RATING_PATTERN = r"^[\x00-\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$"
_ID_COLUMNS = {"user": "user_id", "item": "movie_id"}

OTHER_SIDE = {"user": "item", "item": "user"}
RMSE = "sqrt(avg((rating - prediction) ^ 2))"


def seeded_uniform(*parts: str) -> str:
    digest = f"md5(concat_ws(':', 42, {', '.join(parts)}))"
    return f"(('0x' || substr({digest}, 1, 8))::BIGINT / 4294967296::DOUBLE)"


def dot(left: str, right: str) -> str:
    products = f"list_transform({left}, lambda value, n: value * {right}[n])"
    return f"list_reduce({products}, lambda total, term: total + term)"


def seeded_vector(side: str, entity_id: str, rank: int = 15) -> str:
    return f"list_transform(range({rank}), lambda k: {seeded_uniform(repr(side), entity_id, 'k')})"


def seeded_table(side: str, ratings: str, rank: int = 15) -> str:
    key = _ID_COLUMNS[side]
    return f"""(
        SELECT {key}, {seeded_vector(side, key, rank)} AS factors
        FROM (SELECT DISTINCT {key} FROM {ratings}))"""


def sgd_factors(
    side: str,
    ratings: str,
    initial: str,
    other: str,
    passes: int | str = 31,
    penalty: float = 0.1,
    step_size: float = 0.01,
    order: str | None = None,
) -> str:
    """Build a query for one side's id, ``factors`` and ``n_steps`` after sequential SGD updates."""
    key = _ID_COLUMNS[side]
    other_key = _ID_COLUMNS[OTHER_SIDE[side]]
    update_expr = f"""list_transform(
        [step[-1] - {dot("x", "step")}],
        lambda error: list_transform(
            x, lambda value, k: value + {step_size} * (error * step[k] - {penalty} * value)))[1]"""
    order = order or f"rated_at, {other_key}, rating"
    return f"""(
        SELECT {key},
            list_reduce(repeat(steps, {passes}), lambda x, step: {update_expr}, factors) AS factors,
            len(steps) AS n_steps
        FROM (
            SELECT {key}, list(list_append(factors, rating) ORDER BY {order}) AS steps
            FROM {ratings} JOIN {other} USING ({other_key})
            GROUP BY {key})
        JOIN {initial} USING ({key}))"""


def trained_factors(side: str, ratings: str, rank: int = 15, **hyperparams) -> str:
    """Build a query that trains one side's factors with the other frozen at its initial values."""
    initial = seeded_table(side, ratings, rank)
    other = seeded_table(OTHER_SIDE[side], ratings, rank)
    return sgd_factors(side, ratings, initial, other, **hyperparams)


def scored_pairs(pairs: str, users: str = "users", items: str = "items") -> str:
    """Build a query adding ``score`` (null for unknown ids) and ``prediction`` (also null if 0)."""
    return f"""(
        SELECT pairs.*, {dot("u.factors", "i.factors")} AS score, nullif(score, 0) AS prediction
        FROM {pairs} AS pairs
        LEFT JOIN {users} AS u USING (user_id)
        LEFT JOIN {items} AS i USING (movie_id))"""


def scored_after_training(pairs: str, ratings: str, **hyperparams) -> str:
    return scored_pairs(
        pairs, *(trained_factors(side, ratings, **hyperparams) for side in _ID_COLUMNS)
    )


def top_ten_recommendations(
    side: str, users: str = "users", items: str = "items", where: str = "true"
) -> str:
    """Build a query for one side's top-ten recommendations by scoring every user-item pair."""
    key = _ID_COLUMNS[side]
    other_key = _ID_COLUMNS[OTHER_SIDE[side]]
    return f"""(
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, {other_key})::INT
            AS pos, {other_key}, score
        FROM (
            SELECT user_id, movie_id, {dot("u.factors", "i.factors")} AS score
            FROM {users} AS u, {items} AS i) AS pair
        WHERE {where}
        QUALIFY pos <= 10)"""


def union_both_sides(build_query) -> str:
    """Return the UNION ALL of ``build_query(side, key, other_key)`` for users and items."""
    return " UNION ALL ".join(
        f"({build_query(s, _ID_COLUMNS[s], _ID_COLUMNS[OTHER_SIDE[s]])})"
        for s in _ID_COLUMNS
    )


def _select_valid_vectors(table: str) -> str:
    finite_values = "list_filter(factors, lambda value: isfinite(value))"
    return (
        f"SELECT * FROM {table} WHERE len(factors) = 15 AND len({finite_values}) = 15"
    )


def _parse_integer(field_index: int, data_type: str) -> str:
    is_integer = f"regexp_full_match(fields[{field_index}], '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast(fields[{field_index}] AS {data_type})::BIGINT END"


COMPONENTS = (
    "(generate_subscripts(factors, 1) - 1)::INT AS k, unnest(factors) AS factor"
)

WITH_CLEAN_TABLES = rf"""
WITH
valid AS (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID_RATING_PREDICATE}),
events AS (
    SELECT DISTINCT user_id, movie_id, rating::DOUBLE AS rating, rated_at, event_id, received_at
    FROM rating_feed WHERE {_VALID_RATING_PREDICATE}),
valid_and_events AS (FROM valid UNION ALL SELECT user_id, movie_id, rating, rated_at FROM events),
users AS ({_select_valid_vectors("user_factors")}),
items AS ({_select_valid_vectors("item_factors")}),
drawn AS (SELECT *, {seeded_uniform("'split'", "user_id", "movie_id")} AS draw FROM valid),
train AS (FROM drawn WHERE draw < 0.8),
test AS (FROM drawn WHERE draw >= 0.8),
typed_lines AS (
    SELECT line_id, file_name, len(fields) AS n_fields,
        {_parse_integer(1, "INT")} AS user_id,
        {_parse_integer(2, "INT")} AS movie_id,
        try_cast(regexp_extract(fields[3], '{_RATING_PATTERN}', 1) AS FLOAT)::DOUBLE AS rating,
        {_parse_integer(4, "BIGINT")} AS rated_at
    FROM (SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields FROM rating_lines)),
checked_lines AS (
    SELECT *, CASE
        WHEN n_fields != 4 THEN 'field_count'
        WHEN user_id IS NULL THEN 'user_id'
        WHEN movie_id IS NULL THEN 'movie_id'
        WHEN rating IS NULL OR NOT isfinite(rating) THEN 'rating'
        WHEN rated_at IS NULL THEN 'rated_at' END AS failed_check
    FROM typed_lines)
"""
