"""Ingest ratings from raw text lines, external tables and an at-least-once feed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from latentrec.functions.vectors import is_finite
from latentrec.schema import RATING_COLUMNS

# Accepted field formats. The possessive quantifiers keep matching linear on very long fields,
# and \z, unlike $, rejects a trailing Unicode line separator.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?[fFdD]?[\x00-\x20]*+\z"


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line_text`` as ``user <tab> movie <tab> rating <tab> seconds``.

    Adds ``failed_check`` and the four rating columns. ``failed_check`` is null for a valid line.
    For a malformed line, the rating columns are null and it names the first check that failed:
    ``field_count``, ``user_id``, ``movie_id``, ``rating`` or ``rated_at``. With ``strict``, a
    malformed line fails the job instead.

    Trailing tabs are ignored. Ids must fit 32 bits and may not be padded. The rating is read as
    a 32-bit float and widened, so 3.7 becomes 3.700000047683716.
    """

    def parse_field(index: int, pattern: str, data_type: str) -> Column:
        text = F.get("_fields", index)
        return F.when(text.rlike(pattern), text.try_cast(data_type))

    parsed_fields = F.struct(
        (F.size("_fields") == 4).alias("_four_fields"),
        parse_field(0, _INTEGER_PATTERN, "int").cast("bigint").alias("user_id"),
        parse_field(1, _INTEGER_PATTERN, "int").cast("bigint").alias("movie_id"),
        parse_field(2, _DECIMAL_PATTERN, "float").cast("double").alias("rating"),
        parse_field(3, _INTEGER_PATTERN, "bigint").alias("rated_at"),
    )
    failed_check = (
        F.when(~F.coalesce("_four_fields", F.lit(False)), "field_count")
        .when(F.isnull("user_id"), "user_id")
        .when(F.isnull("movie_id"), "movie_id")
        .when(F.isnull("rating") | ~is_finite("rating"), "rating")
        .when(F.isnull("rated_at"), "rated_at")
    )
    if strict:
        message = F.format_string(
            "rating line fails the %s check: %s", failed_check, "line_text"
        )
        failed_check = F.when(failed_check.isNotNull(), F.raise_error(message)).cast(
            "string"
        )

    trimmed = F.expr(r"trim(TRAILING '\t' FROM line_text)")
    # Filters are not pushed down through inline, so a line is split and matched only once.
    parsed = (
        lines.withColumn("_fields", F.split(trimmed, "\t", 5))
        .select(*lines.columns, F.inline(F.array(parsed_fields)))
        .withColumn("failed_check", failed_check)
    )
    values = [
        F.when(F.isnull("failed_check"), F.col(name)).alias(name)
        for name in RATING_COLUMNS
    ]
    return parsed.select(*lines.columns, "failed_check", *values)


def is_valid_rating() -> Column:
    """Return a predicate for non-null ids and timestamp and a finite rating (no range check)."""
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))
    return is_complete & is_finite("rating")


@dataclass(frozen=True)
class ConformedRatings:
    """A table's valid ratings, and its rejected rows in their original schema."""

    ratings: DataFrame
    rejected: DataFrame


def conform_to_schema(
    table: DataFrame, columns: Mapping[str, str | None] | None = None
) -> ConformedRatings:
    """Conform a table to the rating schema by name, regardless of column order and numeric types.

    ``columns`` maps a rating column to its source column, where the names differ. Mapping
    ``rated_at`` to None accepts a table without timestamps. A missing or non-numeric column raises
    ``ValueError``. A row is rejected if it is not a valid rating, or if an id or timestamp is not
    an integer.
    """
    column_mapping = {name: name for name in RATING_COLUMNS} | dict(columns or {})
    types = {field.name: field.dataType for field in table.schema}
    values = {}
    for name, source in column_mapping.items():
        if name == "rated_at" and source is None:
            values[name] = F.lit(0).cast("bigint")
            continue
        if source not in types:
            raise ValueError(
                f"the table lacks the column {source!r}; it has {table.columns}"
            )
        if not isinstance(types[source], NumericType):
            raise ValueError(
                f"{source!r} is {types[source].simpleString()}, not numeric"
            )
        column = F.col(f"`{source}`")
        if name == "rating":
            values[name] = column.cast("double")
        elif isinstance(types[source], FractionalType):
            values[name] = F.when(
                column.try_cast("bigint") == column, column.try_cast("bigint")
            )
        else:
            values[name] = column.cast("bigint")

    is_valid = is_finite(values["rating"])
    for value in values.values():
        is_valid &= value.isNotNull()
    ratings = table.filter(is_valid).select(
        *(values[name].alias(name) for name in RATING_COLUMNS)
    )
    return ConformedRatings(ratings, table.filter(~is_valid))


def table_fingerprint(table: DataFrame) -> dict:
    """Return the number of ``rows`` and a ``digest`` independent of row order and file layout."""
    n_rows, digest = table.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))
    ).first()
    return {"rows": n_rows, "digest": str(digest)}


def valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return valid ratings with ``event_id`` and ``received_at``, including redeliveries."""
    widened = feed.withColumn("rating", F.col("rating").cast("double"))
    return widened.filter(is_valid_rating()).select(
        "event_id", "received_at", *RATING_COLUMNS
    )


def deduplicate_valid_events(feed: DataFrame) -> DataFrame:
    """Return the feed's valid ratings, deduplicated by ``event_id``."""
    return valid_deliveries(feed).dropDuplicates(["event_id"])


def latest_per_pair(
    ratings: DataFrame, tie_breakers: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest rating for each user-movie pair, breaking ties by the highest rating."""
    latest = F.max(F.struct("rated_at", "rating", *tie_breakers)).alias("latest")
    fields = [f"latest.{name}" for name in ("rating", "rated_at", *tie_breakers)]
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(latest)
        .select("user_id", "movie_id", *fields)
    )


def find_rating_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert when merging ``incoming`` into a current-ratings table.

    ``change_kind`` is ``inserted`` for a new pair and ``updated`` for a strictly newer rating, so
    the merge is idempotent.
    """
    existing = current.select(
        "user_id", "movie_id", F.struct("rated_at", "rating").alias("held")
    )
    change_kind = F.when(F.isnull("held"), "inserted").otherwise("updated")
    return (
        latest_per_pair(incoming)
        .join(existing, ["user_id", "movie_id"], "left")
        .filter(F.isnull("held") | (F.struct("rated_at", "rating") > F.col("held")))
        .select(*RATING_COLUMNS, change_kind.alias("change_kind"))
    )
