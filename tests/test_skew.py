"""Check that skew handling preserves results and distributes hot keys across partitions."""

from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from latentrec.operators.histories import Histories, VectorSource
from latentrec.operators.ordering import number_rows
from latentrec.operators.skew import repartition_with_salt, find_hot_keys, lookup_join
from latentrec.schema import SIDES
from latentrec.session import MAX_GROUP_ROWS
from tests.compare import assert_same_rows, collect_rows

N_ROWS = 6000


@pytest.fixture
def lopsided(spark, cramped, configure):
    """Return a skewed DataFrame: a third of the keys are 7, a third null and the rest unique."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END) AS key"
    return spark.range(N_ROWS, numPartitions=8).selectExpr("id", key_expr)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_finds_hot_keys_per_column_set(lopsided):
    by_key, by_id, by_both = find_hot_keys(lopsided, [["key"], ["id"], ["id", "key"]])
    salt_counts = dict(collect_rows(by_key))

    assert salt_counts.keys() == {7, None} and min(salt_counts.values()) > 8
    assert by_id is None and by_both is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(1, N_ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(lopsided, {"key": lookup_df}, how)
    assert_same_rows(
        joined_df,
        collect_rows(lopsided.join(lookup_df, "key", how).select(joined_df.columns)),
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(N_ROWS).selectExpr("id AS key", "-id AS value")
    assert max_partition_rows(lopsided.join(lookup_df, "key", "left")) > N_ROWS / 3
    assert max_partition_rows(lookup_join(lopsided, {"key": lookup_df})) < N_ROWS / 4


def test_large_groups_have_consecutive_row_numbers_across_partitions(lopsided):
    df = lopsided.dropna().selectExpr("key", "id % 50 AS value")
    expected = []
    for _, group in groupby(sorted(collect_rows(df), reverse=True), lambda row: row[0]):
        group_rows = list(group)
        expected += [
            (*row, pos, len(group_rows)) for pos, row in enumerate(group_rows, start=1)
        ]
    assert_same_rows(number_rows(df, ["key"], [F.desc("value")], source=df), expected)


@pytest.fixture
def copied_ratings(spark, configure):
    """Return ratings where a third are duplicates of one row and other ids are multiples of 64."""
    configure({MAX_GROUP_ROWS: 200})
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 500 * 64) AS user_id",
        "if(id % 3 = 0, 1, id % 301 * 64) AS movie_id",
        "4D AS rating",
        "0L AS rated_at",
    )


@pytest.mark.parametrize("side", SIDES)
def test_blocks_are_bounded_and_evenly_distributed(copied_ratings, side):
    def count_ratings(block):
        return pa.table({"size": [len(block.ratings)]})

    seeded = VectorSource(seed=0)
    block_sizes = Histories(copied_ratings, side).map_blocks(
        count_ratings, "size bigint", seeded, seeded, 2
    )
    partition_stats = block_sizes.groupBy(F.spark_partition_id()).agg(
        F.sum("size"), F.max("size")
    )
    _, partition_sizes, max_block_sizes = zip(*collect_rows(partition_stats))

    assert sum(partition_sizes) == N_ROWS
    assert max(max_block_sizes) <= 200 and max(partition_sizes) < N_ROWS / 4


@pytest.mark.parametrize("side", SIDES)
def test_salted_repartition_distributes_hot_key_across_partitions(copied_ratings, side):
    (hot_keys,) = find_hot_keys(copied_ratings, [[side.id]])
    repartitioned_df = repartition_with_salt(copied_ratings, side.id, hot_keys, 64)
    partition_sizes = Counter(
        collect_rows(repartitioned_df.select(F.spark_partition_id()))
    )
    assert (
        partition_sizes.total() == N_ROWS and max(partition_sizes.values()) < N_ROWS / 6
    )
