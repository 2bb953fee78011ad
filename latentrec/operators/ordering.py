"""Sorting, row numbering and running totals for groups and tables too large for one task."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentrec.operators.skew import find_hot_keys
from latentrec.scratch import materialize
from latentrec.session import MAX_GROUP_ROWS, get_int_conf, get_max_shuffle_partitions

Order = Sequence[Column | str]


def row_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of its monotonic id."""
    return F.monotonically_increasing_id() % (1 << 33)


def range_partition_and_sort(
    df: DataFrame, order: Order, n_partitions: int
) -> DataFrame:
    """Sort ``df`` into balanced range partitions and add the partition id as ``partition``.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    # Including the source partition id lets many identical rows be split across partitions.
    return (
        df.withColumn("partition", F.spark_partition_id())
        .repartitionByRange(n_partitions, *order, "partition")
        .drop("partition")
        .sortWithinPartitions(*order)
        .withColumn("partition", F.spark_partition_id())
    )


def number_rows(
    df: DataFrame, keys: list[str], order: Order, source: DataFrame
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group, and ``group_size``.

    Keys must not be null. Hot keys are detected in ``source``, a cheap-to-read table from which
    ``df`` was derived.
    """
    (hot_keys,) = find_hot_keys(source, [keys])
    if hot_keys is None:
        return _number_small_groups(df, keys, order)
    df = materialize(df, "groups")
    small_df, skewed_df = (
        df.join(hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    numbered = _number_small_groups(small_df, keys, order)
    return numbered.unionByName(_number_skewed_groups(skewed_df, keys, order))


def _number_small_groups(df: DataFrame, keys: list[str], order: Order) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.row_number().over(ordered_window).cast("bigint").alias("pos"),
        F.count("*").over(group_window).alias("group_size"),
    )


def _number_skewed_groups(df: DataFrame, keys: list[str], order: Order) -> DataFrame:
    """Number a group's rows within each partition, offset by its counts in earlier partitions."""
    sorted_df = range_partition_and_sort(
        df, [*keys, *order], get_max_shuffle_partitions(df.sparkSession)
    )
    sorted_df = materialize(sorted_df.withColumn("pos", row_in_partition()), "sorted")
    partition_stats = sorted_df.groupBy(*keys, "partition").agg(
        F.count("*").alias("size"), F.max("pos").alias("last")
    )
    group_window = Window.partitionBy(*keys)
    offsets = partition_stats.select(
        *keys,
        "partition",
        (F.sum("size").over(group_window.orderBy("partition")) - F.col("last")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    # Safe to broadcast: at most one row per hot key plus one per partition.
    return (
        sorted_df.join(F.broadcast(offsets), [*keys, "partition"])
        .withColumn("pos", F.col("pos") + F.col("offset"))
        .drop("partition", "offset")
    )


def running_totals(
    df: DataFrame, key: str, aggregations: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running aggregate, ordered by ``key``.

    ``key`` must be unique, and each aggregate must be able to merge its own partial results, like
    a sum or a sketch union. Each range partition after the first starts with an extra null-key row
    holding the aggregate of all preceding partitions.
    """
    spark = df.sparkSession

    def build_running_aggs(window) -> list[Column]:
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [
            agg_func(name).over(window).alias(name)
            for name, agg_func in aggregations.items()
        ]

    df = materialize(df, "totals")
    n_partitions = math.ceil(df.count() / get_int_conf(spark, MAX_GROUP_ROWS))
    sorted_df = range_partition_and_sort(
        df, [key], min(max(1, n_partitions), get_max_shuffle_partitions(spark))
    )
    if n_partitions > 1:
        sorted_df = materialize(sorted_df, "sorted")
        subtotals = sorted_df.groupBy("partition").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        # This window is unpartitioned, but holds only one row per range partition.
        offsets = subtotals.select(
            (F.col("partition") + 1).alias("partition"),
            *build_running_aggs(Window.orderBy("partition")),
        )
        sorted_df = sorted_df.unionByName(offsets, allowMissingColumns=True)
    running = build_running_aggs(
        Window.partitionBy("partition").orderBy(F.asc_nulls_first(key))
    )
    return sorted_df.select(key, *running).filter(F.isnotnull(key))
