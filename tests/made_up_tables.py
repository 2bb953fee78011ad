"""Small, fully synthetic versions of the service's tables for testing edge cases.

The data is skewed: one movie and one user each account for about a third of the ratings, and
one rating is heavily duplicated. It also includes nulls, non-finite numbers, extreme IDs and
timestamps, ties and malformed vectors.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from latentrec.sources.catalog import SCHEMAS, STORED_RANK

NAN, INF = float("nan"), float("inf")
HOT_USER, HOT_MOVIE = 7, 7
USER_IDS = [-(2**63), -5, 0, 2**33, 2**63 - 1, *range(1, 36)]
MOVIE_IDS = [-(2**40), 0, 2**63 - 1, *range(1, 24)]

# Deliberately malformed lines, each mapped to the first validation check it fails.
BAD_LINES = {
    "": "field_count",
    "\t\t\t": "field_count",
    "1\t10\t4": "field_count",
    "1\t10\t4\t": "field_count",
    "1\t10\t4\t100\t5": "field_count",
    "1\t10\t4\t100\t ": "field_count",
    "1,10,4,100": "field_count",
    "1\t10\t4\t100" * 3000: "field_count",
    "user\tmovie\trating\ttime": "user_id",
    "\t10\t4\t100": "user_id",
    " 1\t10\t4\t100": "user_id",
    "1.0\t10\t4\t100": "user_id",
    "2147483648\t10\t4\t100": "user_id",
    "\N{ZERO WIDTH NO-BREAK SPACE}1\t10\t4\t100": "user_id",
    "\N{ARABIC-INDIC DIGIT ONE}\t10\t4\t100": "user_id",
    '"1"\t10\t4\t100': "user_id",
    "1\t\t4\t100": "movie_id",
    "1\t-2147483649\tNaN\t100": "movie_id",
    "1\t10\tNaN\t100": "rating",
    "1\t10\tInfinity\t100": "rating",
    "1\t10\t1e39\t100": "rating",
    "1\t10\t3,5\t100": "rating",
    "1\t10\t0x1p2\t100": "rating",
    "1\t10\t.\t100": "rating",
    "1\t10\t\N{NO-BREAK SPACE}4\t100": "rating",
    "1\t10\t" + "4" * 30000 + "x\t100": "rating",
    "1\t10\t4\t100 ": "rated_at",
    "1\t10\t4\t100\N{LINE SEPARATOR}": "rated_at",
    "1\t10\t4\t9223372036854775808": "rated_at",
    "1\t10\t4\t2020-01-01": "rated_at",
}

VALID_EDGE_CASE_LINES = {
    "1\t10\t3.7\t100": (1, 10, 3.700000047683716, 100),
    "1\t10\t4\t100\t\t": (1, 10, 4.0, 100),
    "+7\t-3\t9\t0": (7, -3, 9.0, 0),
    "1\t10\t \x014 \t100": (1, 10, 4.0, 100),
    "0" * 21
    + "1\t-2147483648\t35e-1\t-9223372036854775808": (1, -(2**31), 3.5, -(2**63)),
    "2147483647\t0\t4f\t+5": (2**31 - 1, 0, 4.0, 5),
    "2\t3\t4.\t5": (2, 3, 4.0, 5),
    "2\t3\t-.5D\t5": (2, 3, -0.5, 5),
    "2\t4\t2." + "5" * 300 + "\t5": (2, 4, 2.555555582046509, 5),
}


def get_arrow_schema(name: str) -> pa.Schema:
    arrow_types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "float": pa.float32(),
        "string": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<double>": pa.list_(pa.float64()),
    }
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.schema(
        [(column, arrow_types[data_type]) for column, data_type in columns]
    )


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    schema = get_arrow_schema(name)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every catalog table as Parquet, leaving those not in ``tables`` empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_timestamp(seconds: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_low_rank_ratings() -> list[tuple]:
    """Sample about 25% of a 300-user by 200-movie rating matrix with three latent factors."""
    rng = random.Random(7)
    user_factors, movie_factors = (
        [[rng.random() for _ in range(3)] for _ in range(n)] for n in (300, 200)
    )
    return [
        (
            user,
            movie,
            1 + 4 * sum(a * b for a, b in zip(user_vector, movie_vector)) / 3,
            0,
        )
        for user, user_vector in enumerate(user_factors)
        for movie, movie_vector in enumerate(movie_factors)
        if rng.random() < 0.25
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)

    def sample_id_pair() -> tuple[int, int]:
        user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USER_IDS)
        return user, HOT_MOVIE if rng.random() < 1 / 3 else rng.choice(MOVIE_IDS)

    def sample_rating() -> tuple:
        rated_at = rng.choice([-1, 0, 5, 5, 1_700_000_000_000, rng.randrange(10**8)])
        return (
            *sample_id_pair(),
            rng.choice([-1.0, 0.0, 1.0, 2.5, 3.7, 4.0, 5.0, 10.0]),
            rated_at,
        )

    def make_factor_rows(ids: list[int]) -> list[tuple]:
        valid = [[rng.uniform(-0.4, 1) for _ in range(STORED_RANK)] for _ in ids]
        corrupted = [valid[0][:-1] + [value] for value in (NAN, INF, -INF, None)]
        edge_cases = [
            None,
            [],
            valid[0][:3],
            valid[0] * 2,
            *corrupted,
            [0.0] * STORED_RANK,
        ]
        edge_cases += [valid[1], valid[1], [-value for value in valid[2]]]
        return list(zip(ids[:-1], valid[: len(ids) - len(edge_cases) - 1] + edge_cases))

    invalid = [(None, 1, 3.0, 1), (1, None, 3.0, 1), (1, 1, None, 1), (1, 1, 3.0, None)]
    invalid += [
        (1, 1, NAN, 1),
        (1, 1, INF, 1),
        (99, 99, -INF, 1),
        (None, None, None, None),
    ]
    disconnected = [
        (500, 500, 4.0, 2**63 - 1),
        (501, 500, 2.0, -(2**63)),
        (502, 501, 1.0, 3),
    ]
    ratings = (
        [sample_rating() for _ in range(260)]
        + [(3, 2, 4.0, 5)] * 70
        + invalid
        + disconnected
    )

    events = (
        [sample_rating() for _ in range(150)]
        + ratings[:10]
        + invalid
        + [(600, 600, 5.0, 9)]
    )
    feed = [
        (
            event_id,
            make_timestamp(rng.randrange(40)),
            movie,
            user,
            rated_at,
            rating,
            None,
        )
        for event_id, (user, movie, rating, rated_at) in enumerate(events, start=-3)
    ]
    requests = [
        (
            rng.choice([1, 1, 2, 3]),
            *sample_id_pair(),
            make_timestamp(n),
            rng.choice([" Home ", "", None]),
            "a\nb",
        )
        for n in range(150)
    ]
    requests += [
        (4, None, 1, make_timestamp(0), None, None),
        (4, 1, None, make_timestamp(0), None, None),
    ] * 2

    int32_id_ratings = [
        row for row in ratings[:330] if abs(row[0]) < 2**31 and abs(row[1]) < 2**31
    ]
    lines = [("clean.tsv", "\t".join(map(str, row))) for row in int32_id_ratings]
    lines += [("Clean.tsv", text) for text in VALID_EDGE_CASE_LINES]
    lines += [
        ("a dir/mixed.tsv", text) for text in [*BAD_LINES, *VALID_EDGE_CASE_LINES]
    ]
    return {
        "ratings": ratings,
        "rating_feed": feed + feed[:20] + feed[:1] * 30,
        "rating_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "score_requests": requests + requests[:5],
        "user_factors": make_factor_rows(USER_IDS),
        "item_factors": make_factor_rows(MOVIE_IDS),
        "target_users": [
            (user, None) for user in [None, 0, 0, 7, 31, 30, 999, 2**63 - 1]
        ],
        "target_movies": [(movie, "spring") for movie in [None, 0, 7, 7, 19, 18, 999]],
    }
