"""Skew-tolerant joins based on hot key detection and salting."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from latentrec.scratch import materialize
from latentrec.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    get_default_parallelism,
    estimate_size_bytes,
    get_int_conf,
    get_max_shuffle_partitions,
    will_be_broadcast,
)

SALT_COLUMN = "_lane"

# Below this size, processing a key in one task is faster than the extra stages salting requires.
_MIN_HOT_KEY_ROWS = 1 << 16
_SAMPLED_ROWS_PER_HOT_KEY = 256
_SALT_BUCKETS_PER_PARTITION = 4
# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def find_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[DataFrame | None]:
    """Return the hot keys for each set of key columns, or None for a set that has none.

    ``_lanes`` is the number of salt buckets a key needs so that each bucket fills at most a quarter
    of a shuffle partition. This guarantees fewer than four hot keys per partition for any input.
    All key sets share one sampled scan; sampling affects load balancing but never results.
    """
    if not key_sets:
        return []
    spark = df.sparkSession
    min_rows = min(_MIN_HOT_KEY_ROWS, get_int_conf(spark, MAX_GROUP_ROWS))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_max_shuffle_partitions(spark)

    names = list(dict.fromkeys(key for keys in key_sets for key in keys))
    columns = [quoted(name) for name in names]
    # The empty grouping set counts the whole sample, so the maximum count is the sample size.
    top_groups = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .groupingSets(
            [[quoted(key) for key in keys] for keys in [*key_sets, []]], *columns
        )
        .agg(F.count("*").alias("_rows"), F.grouping_id().alias("_set"))
        .orderBy(F.desc("_rows"))
        .limit(1 + total_buckets * len(key_sets))
        .toArrow()
    )
    counts = top_groups["_rows"].to_numpy()
    rows_per_bucket = max(min_rows * fraction, counts.max(initial=0) / total_buckets)
    buckets_per_key = np.ceil(counts / rows_per_bucket).astype(np.int32)

    def select_hot_keys(keys: Sequence[str]) -> DataFrame | None:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(names)) if name not in keys
        )
        is_hot = (top_groups["_set"].to_numpy() == grouping_id) & (buckets_per_key > 1)
        hot_keys = (
            top_groups.select(list(keys))
            .append_column("_lanes", pa.array(buckets_per_key))
            .filter(is_hot)
        )
        return F.broadcast(spark.createDataFrame(hot_keys)) if len(hot_keys) else None

    return [select_hot_keys(keys) for keys in key_sets]


def lookup_join(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to lookup tables with unique keys, given as ``{join key: table}``.

    Spark broadcasts tables below ``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a
    shuffle join, with each hot key salted in proportion to its row count. ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. The columns of ``df`` come first, in their original
    order.

    If ``df`` is expensive to compute, pass its upstream DataFrame as ``source`` to sample that for
    hot keys instead. Streaming DataFrames cannot be sampled, so their skew is left to Spark.
    """
    shuffle_keys = [
        key for key, table in tables.items() if not will_be_broadcast(table)
    ]
    key_sets = [] if df.isStreaming else [[key] for key in shuffle_keys]
    hot_keys = dict(
        zip(shuffle_keys, find_hot_keys(df if source is None else source, key_sets))
    )
    joined = df
    # Run shuffle joins first to avoid shuffling the columns added by broadcast joins. Start with
    # the smallest table: its joined values form the longest runs, which compress well in a shuffle.
    for key in sorted(
        tables,
        key=lambda key: (key not in shuffle_keys, estimate_size_bytes(tables[key])),
    ):
        if hot_keys.get(key) is None:
            joined = joined.join(tables[key], key, how)
        else:
            joined = _salted_join(joined, tables[key], key, how, hot_keys[key])
    names = dict.fromkeys(
        name for table in (df, *tables.values()) for name in table.columns
    )
    return joined.select(*(quoted(name) for name in names if name in joined.columns))


def lookup_vectors(
    df: DataFrame, tables: Mapping[str, DataFrame], rank: int
) -> DataFrame:
    """Run an inner :func:`lookup_join` against two tables, each with a key and a non-null vector.

    If both tables are large, every row would carry its first vector through the second shuffle. To
    reduce shuffle size, the smaller table's most frequently used vectors are broadcast, up to the
    broadcast limit, and only rows with other keys carry a vector. ``df`` is scanned several times,
    so it should be cheap to compute.
    """
    key, other_key = sorted(tables, key=lambda key: estimate_size_bytes(tables[key]))
    table = tables[key]
    max_broadcast_rows = get_int_conf(df.sparkSession, MAX_BROADCAST_BYTES) // (
        8 * (rank + 1)
    )
    if will_be_broadcast(table) or not max_broadcast_rows:
        return lookup_join(df, tables, "inner")
    top_keys = (
        df.groupBy(key).count().orderBy(F.desc("count"), key).limit(max_broadcast_rows)
    )
    popular_vectors = materialize(
        table.join(F.broadcast(top_keys), key, "left_semi"), "popular"
    )
    popular_keys, (vector_col,) = (
        F.broadcast(popular_vectors.select(key)),
        table.drop(key).columns,
    )

    long_tail_df = lookup_join(
        df.join(popular_keys, key, "left_anti"), {key: table}, "inner"
    )
    matched_df = long_tail_df.unionByName(
        df.join(popular_keys, key, "left_semi"), allowMissingColumns=True
    )
    joined = (
        lookup_join(matched_df, {other_key: tables[other_key]}, "inner", source=df)
        .join(
            F.broadcast(popular_vectors.withColumnRenamed(vector_col, "_popular")),
            key,
            "left",
        )
        .withColumn(vector_col, F.coalesce(vector_col, "_popular"))
    )
    names = dict.fromkeys(
        name for input_df in (df, *tables.values()) for name in input_df.columns
    )
    return joined.select(*map(quoted, names))


def _salted_join(
    df: DataFrame, table: DataFrame, key: str, how: str, hot_keys: DataFrame
) -> DataFrame:
    replicated = replicate_for_salts(table, key, hot_keys)
    return (
        add_salt(df, key, hot_keys)
        .join(replicated, [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def add_salt(df: DataFrame, key: str, hot_keys: DataFrame | None) -> DataFrame:
    """Add a salt column that splits the keys from :func:`find_hot_keys`. Other keys get salt 0."""
    if hot_keys is None:
        return df.withColumn(SALT_COLUMN, F.lit(0))
    # Hashing the source partition id spreads even exact duplicates and is stable on task retry.
    integer_cols = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    row_hash = F.hash(F.spark_partition_id(), *integer_cols)
    n_buckets = F.coalesce("_lanes", F.lit(1))
    salt = F.when(F.isnull(quoted(key)), row_hash).otherwise(
        F.pmod(row_hash, n_buckets)
    )
    return df.join(hot_keys, key, "left").withColumn(SALT_COLUMN, salt).drop("_lanes")


def replicate_for_salts(
    table: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Replicate each row once per salt value that :func:`add_salt` uses for its key."""
    if hot_keys is None:
        return table.withColumn(SALT_COLUMN, F.lit(0))
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1))
    return (
        table.join(hot_keys, key, "left").withColumn(SALT_COLUMN, salts).drop("_lanes")
    )


def repartition_with_salt(
    df: DataFrame, key: str, hot_keys: DataFrame | None, n_partitions: int
) -> DataFrame:
    """Salt the hot keys, then repartition and sort within partitions by key and salt."""
    partitioned = add_salt(df, key, hot_keys).repartition(
        n_partitions, key, SALT_COLUMN
    )
    return partitioned.sortWithinPartitions(key, SALT_COLUMN)


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table that is too small to provide an input split for every core.

    Use this before expensive processing. Large tables are returned unchanged.
    """
    n_cores = get_default_parallelism(df.sparkSession)
    if estimate_size_bytes(df) >= n_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(n_cores, F.xxhash64(unique_key))
