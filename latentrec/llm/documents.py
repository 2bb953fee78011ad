"""Shared Spark helpers for the text operators: document keys, columns and materialization."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.buffers import CHUNK_BYTES, iter_chunks, make_struct_array
from latentrec.scratch import materialize

KEY_TYPE = "struct<id: bigint, hash: bigint>"
SPANS_TYPE = "array<struct<start: int, end: int>>"
# Replaces a null id in a document key so that those documents sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

_LOW_DISK_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def doc_key() -> Column:
    """Return a key that sorts by id and identifies documents even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("hash"))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit("")))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**18}"


def prevent_filter_pushdown(df: DataFrame, col_name: str) -> DataFrame:
    """Block filter pushdown on an expensive column, which would otherwise be evaluated twice."""
    return df.withColumn(col_name, F.explode_outer(F.array(col_name)))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, replacing any with the same name."""
    fields = df.schema[struct_col].dataType.names
    return (
        prevent_filter_pushdown(df, struct_col)
        .drop(*fields)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def join_on_doc_key(
    docs: DataFrame, lookup_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join the second column of ``lookup_df`` onto ``docs`` as ``output_col``.

    The first column of ``lookup_df`` is the join key and must be a unique :func:`doc_key`.

    The lookup table grows with the corpus and takes many times its compressed size in memory, so it
    is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    key_col = temp_column_name("key")
    hinted_df = lookup_df.toDF(key_col, output_col).hint("shuffle_hash")
    return docs.join(hinted_df, doc_key() == F.col(key_col), how).drop(key_col)


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup to reduce disk usage."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_WRITE_CONF}
    try:
        for key, value in _LOW_DISK_WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with lean_writes(df.sparkSession):
        return materialize(df, label)


def apply_in_chunks(
    func: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the input columns as an Arrow UDF, one chunk at a time.

    Each call receives about ``size`` bytes or list elements of the first input. If the only input
    is another column built by this function, Spark runs both UDFs in the same Python worker.
    """
    is_single_input = len(inputs) == 1

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = make_struct_array(only=batch) if is_single_input else batch
            for chunk in iter_chunks(rows, rows.field(0), size):
                yield func(*chunk.flatten())

    return F.arrow_udf(run, result_type)(
        inputs[0] if is_single_input else F.struct(*inputs)
    )
