"""Jobs that ingest ratings from files, archived lines, other tables and the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators.ingest import (
    conform_to_schema,
    table_fingerprint,
    latest_per_pair,
    find_rating_upserts,
    parse_lines,
    valid_deliveries,
)
from latentrec.operators.skew import lookup_join, repartition_if_small
from latentrec.schema import RATING_COLUMNS
from latentrec.scratch import materialize, new_shared_path, write_table
from latentrec.sources.catalog import Catalog
from latentrec.sources.rating_files import (
    read_lines,
    read_load_result,
    parse_and_route_lines,
)
from latentrec.sources.table_store import TableStore, Version


def ratings_read(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load rating files into ``table=ratings``, routing malformed lines to ``table=quarantine``.

    With ``strict``, a malformed line fails the load instead and nothing is committed. Returns the
    loaded ratings, one per valid line, including duplicates.
    """
    output_dir = output_dir or new_shared_path(spark, "loaded")
    parse_and_route_lines(read_lines(spark, input_dir), strict).write.partitionBy(
        "table"
    ).parquet(output_dir)
    return read_load_result(spark, output_dir).ratings


def load_whole_files(lines: DataFrame, output_dir: str | None = None) -> Version:
    """Load only files with no malformed lines, and publish the ``ratings`` and ``manifest`` tables.

    The manifest has a row for every file, so rejected files can be requested again.
    """
    spark = lines.sparkSession
    parsed = materialize(
        parse_lines(lines).select("file_name", *RATING_COLUMNS), "parsed"
    )
    n_bad = F.count_if(F.isnull("rating"))
    manifest = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        n_bad.alias("n_bad"),
        (n_bad == 0).alias("loaded"),
        F.when(n_bad == 0, F.sum("rating")).alias("rating_sum"),
    )
    valid_files = manifest.filter("loaded").select("file_name")
    ratings = lookup_join(parsed, {"file_name": valid_files}, "left_semi").select(
        *RATING_COLUMNS
    )
    store = TableStore(spark, output_dir or new_shared_path(spark, "loaded"))
    return store.publish({"ratings": ratings, "manifest": manifest})


def ratings_read_strict(
    spark: SparkSession,
    data_dir: str,
    *,
    text_files: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load or reject each rating file as a whole, and return the load manifest.

    Reads the files archived in ``rating_lines``, or those in ``data_dir`` if ``text_files`` is set.
    Returns one row per ``file_name``: ``n_lines``, ``n_bad``, ``loaded`` and, for loaded files, a
    ``rating_sum`` checksum.
    """
    if text_files:
        lines = read_lines(spark, data_dir)
    else:
        lines = repartition_if_small(
            Catalog(spark, data_dir).table("rating_lines"), "line_id"
        )
    return load_whole_files(lines, output_dir).read("manifest")


def ratings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived line into a rating, or report its first failed validation check.

    Returns one row per ``line_id``, with either ``failed_check`` or the four rating columns.
    """
    lines = repartition_if_small(
        Catalog(spark, data_dir).table("rating_lines"), "line_id"
    )
    return parse_lines(lines).select("line_id", "failed_check", *RATING_COLUMNS)


def ratings_conform(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "rating_feed",
    output_dir: str | None = None,
) -> DataFrame:
    """Conform a table to the rating schema by column name, writing invalid rows to ``rejected``.

    Returns the valid ratings, including duplicates. Fails if a required column is missing.
    """
    conformed = conform_to_schema(Catalog(spark, data_dir).as_written(table))
    write_table(
        conformed.rejected,
        f"{output_dir or new_shared_path(spark, 'conformed')}/rejected",
    )
    return conformed.ratings


def ratings_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, keyed by user and movie.

    The table is built from the history on the first run and rebuilt whenever the history changes;
    otherwise, each run's feed is merged incrementally. Returns one row per user and movie, with a
    ``change_kind`` of ``inserted``, ``updated`` or ``kept``.
    """
    catalog = Catalog(spark, data_dir)
    store = TableStore(spark, output_dir or new_shared_path(spark, "current-ratings"))
    version = store.latest()
    metadata = {"history": table_fingerprint(catalog.ratings())}
    if version is None or version.notes != metadata:
        current = latest_per_pair(catalog.ratings()).withColumn(
            "change_kind", F.lit("kept")
        )
        version = store.publish({"ratings": current}, metadata)
    changes = find_rating_upserts(
        version.read("ratings"), valid_deliveries(catalog.table("rating_feed"))
    )
    merged = store.upsert(
        {"ratings": changes}, {"ratings": ["user_id", "movie_id"]}, metadata
    )
    return merged.read("ratings")
