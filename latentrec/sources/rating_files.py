"""Ingestion of headerless, tab-separated rating files into the ratings and quarantine tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators.ingest import parse_lines
from latentrec.schema import RATING_COLUMNS

_LOADED_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at bigint,"
    " file_name string, line_text string, failed_check string, table string"
)


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file or directory, including empty lines."""
    return select_line_columns(spark.read.text(path))


def parse_and_route_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines and tag each with its target ``table``: ``ratings`` or ``quarantine``.

    Writing the result partitioned by ``table`` populates both in one scan and one commit.
    """
    is_invalid = F.col("failed_check").isNotNull()
    return parse_lines(lines, strict).select(
        *RATING_COLUMNS,
        F.when(is_invalid, F.col("file_name")).alias("file_name"),
        F.when(is_invalid, F.col("line_text")).alias("line_text"),
        "failed_check",
        F.when(is_invalid, "quarantine").otherwise("ratings").alias("table"),
    )


@dataclass(frozen=True)
class LoadResult:
    """A load's parsed ratings, and its quarantined raw lines with source file and failed check."""

    ratings: DataFrame
    quarantine: DataFrame


def read_load_result(spark: SparkSession, path: str) -> LoadResult:
    df = spark.read.schema(_LOADED_SCHEMA).parquet(path)
    return LoadResult(
        df.filter("table = 'ratings'").select(*RATING_COLUMNS),
        df.filter("table = 'quarantine'").select(
            "file_name", "line_text", "failed_check"
        ),
    )
