"""Exchange vectors between the rating blocks that compute them and the blocks that need them.

Ids are hash-partitioned into shards. Blocks send their results for an id to its shard, which
merges them into one vector and forwards it to each block that requests it.

Iterative training transfers about one vector per rating per pass. With one row per vector, the
shuffle would cost far more than the computation. Everything a task sends to one block or shard is
therefore packed into a single message row: ``ids``, and a fixed number of ``values`` per id.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.arrays import (
    from_binary,
    from_matrix,
    find_indices,
    rechunk,
    to_binary,
    to_matrix,
)
from latentrec.schema import Side
from latentrec.session import (
    MAX_GROUP_ROWS,
    get_default_parallelism,
    get_int_conf,
    get_max_shuffle_partitions,
)

ADDRESS_COLUMNS = ("partition", "address")
MESSAGE_SCHEMA = (
    "partition int, address bigint, label string, ids binary, values binary"
)
# A block or shard address is its partition id, then its index in that partition in this many bits.
PLACE_BITS = 24

_MIN_BLOCK_ROWS = 1 << 14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Layout:
    """The partitioning of ratings into blocks, and of their ids into the same number of shards."""

    n_partitions: int
    n_shards: int
    block_rows: int

    @classmethod
    def of(cls, ratings: DataFrame, row_weight: int = 1) -> "Layout":
        """Size a layout for ``ratings``. A ``row_weight`` above 1 shrinks blocks to save memory."""
        return cls.for_count(ratings.sparkSession, ratings.count(), row_weight)

    @classmethod
    def for_count(
        cls, spark: SparkSession, n_ratings: int, row_weight: int = 1
    ) -> "Layout":
        block_rows = max(1, get_int_conf(spark, MAX_GROUP_ROWS) // row_weight)
        n_blocks = max(
            math.ceil(n_ratings / block_rows),
            min(get_default_parallelism(spark), n_ratings // _MIN_BLOCK_ROWS + 2),
        )
        return cls(
            min(n_blocks, get_max_shuffle_partitions(spark)), n_blocks, block_rows
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Shuffle rows to their destination partition."""
        return df.repartitionById(self.n_partitions, F.col("partition"))

    def to_shards(self, label: str, ids: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build messages that route each id's row of ``values`` to its shard."""
        hashes = (ids.astype(np.uint64) * _GOLDEN_RATIO >> 32).astype(np.int64)
        shard_indices, partitions = np.divmod(
            hashes * self.n_shards >> 32, self.n_partitions
        )
        return pack_messages(
            label, partitions << PLACE_BITS | shard_indices, ids, values
        )


def group_by_address(df: DataFrame) -> GroupedData:
    """Group shuffled rows by address, re-aliasing the columns to avoid self-join ambiguity."""
    return df.toDF(*df.columns).groupBy(*ADDRESS_COLUMNS)


def pack_messages(
    label: str,
    addresses: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
    indices: np.ndarray | None = None,
) -> pa.Table:
    """Pack ids and values into one message per distinct address.

    ``addresses[i]`` receives row ``indices[i]``, or row ``i`` if ``indices`` is omitted.
    """
    order = np.argsort(addresses, kind="stable")
    order = order if indices is None else indices[order]
    addresses, counts = np.unique(addresses, return_counts=True)
    return pa.table(
        {
            "partition": (addresses >> PLACE_BITS).astype(np.int32),
            "address": addresses,
            "label": pa.repeat(label, len(addresses)),
            "ids": to_binary(ids[order], counts),
            "values": to_binary(values.take(order, axis=0), counts),
        }
    )


def unpack_messages(
    messages: pa.Table, label: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in all messages with this label, and a row of ``width`` values per id."""
    has_label = pc.equal(messages["label"], label).to_pylist()
    ids = from_binary(compress(messages["ids"], has_label), np.int64)
    return ids, from_binary(compress(messages["values"], has_label), float).reshape(
        -1, width
    )


def unpack_messages_into(
    values: np.ndarray, ids: np.ndarray, messages: pa.Table, label: str
) -> np.ndarray:
    """Fill ``values`` by id without an intermediate copy; return the updated row indices."""
    has_label = pc.equal(messages["label"], label).to_pylist()
    indices = find_indices(
        from_binary(compress(messages["ids"], has_label), np.int64), ids
    )
    offset = 0
    for payload in compress(messages["values"], has_label):
        received = np.frombuffer(payload.as_buffer()).reshape(-1, values.shape[1])
        values[indices[offset : offset + len(received)]] = received
        offset += len(received)
    return indices


@dataclass(frozen=True)
class Shards:
    """One side's vectors, held as messages from the blocks before the shuffle to the shards.

    ``parcels`` holds the messages; those labeled with the side's name contain final vectors.
    ``settle`` merges a shard's messages into distinct ids, their rating counts and their vectors.
    ``is_stored`` means the messages are materialized and can be reread without recomputation.
    """

    side: Side
    layout: Layout
    parcels: DataFrame
    settle: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]
    is_stored: bool = False

    @classmethod
    def of(cls, table: DataFrame, side: Side, layout: Layout, rank: int) -> "Shards":
        """Build shards from a factor table; the inverse of :meth:`table`."""

        def pack_batches(batches):
            for chunk in rechunk(batches, _MIN_BLOCK_ROWS):
                values = np.c_[
                    chunk["n_ratings"].to_numpy(), to_matrix(chunk["factors"], rank)
                ]
                messages = layout.to_shards(
                    side.name, chunk[side.id].to_numpy(), values
                )
                yield from messages.to_batches()

        def unpack_vectors(messages):
            ids, values = unpack_messages(messages, side.name, 1 + rank)
            return ids, values[:, 0], values[:, 1:]

        return cls(
            side, layout, table.mapInArrow(pack_batches, MESSAGE_SCHEMA), unpack_vectors
        )

    def table(self) -> DataFrame:
        """Return a factor table with the id, ``factors`` and ``n_ratings`` columns.

        If the messages are materialized, final vectors skip the shuffle.
        """
        merge_fn, id_col = self.settle, self.side.id

        def to_factor_table(messages):
            ids, n_ratings, vectors = merge_fn(messages)
            n_ratings = n_ratings.astype(np.int64)
            return pa.table(
                {id_col: ids, "factors": from_matrix(vectors), "n_ratings": n_ratings}
            )

        def unpack_locally(batches):
            for batch in batches:
                yield from to_factor_table(pa.Table.from_batches([batch])).to_batches()

        def shuffle_and_merge(messages: DataFrame) -> DataFrame:
            return group_by_address(self.layout.send(messages)).applyInArrow(
                to_factor_table, schema
            )

        schema = f"{id_col} bigint, factors array<double>, n_ratings bigint"
        if not self.is_stored:
            return shuffle_and_merge(self.parcels)
        is_final = F.col("label") == self.side.name
        final_vectors = self.parcels.filter(is_final).mapInArrow(unpack_locally, schema)
        return final_vectors.union(shuffle_and_merge(self.parcels.filter(~is_final)))


def serve_vector_requests(requests: DataFrame, sources: Sequence[Shards]) -> DataFrame:
    """Build response messages with the vectors that each block requested from the shards.

    ``requests`` are messages already shuffled to the shards, labeled with a side's name. Each
    id's value is the address of the requesting block.
    """
    merge_fns = {source.side.name: source.settle for source in sources}

    def build_responses(shard_requests, messages):
        responses = []
        for label, merge_fn in merge_fns.items():
            ids, _, vectors = merge_fn(messages)
            requested_ids, block_addresses = unpack_messages(shard_requests, label, 1)
            indices = find_indices(requested_ids, ids)
            addresses = block_addresses[indices >= 0, 0].astype(np.int64)
            indices = indices[indices >= 0]
            responses.append(pack_messages(label, addresses, ids, vectors, indices))
        return pa.concat_tables(responses)

    messages = reduce(DataFrame.union, (source.parcels for source in sources))
    shards = group_by_address(sources[0].layout.send(messages))
    return (
        group_by_address(requests)
        .cogroup(shards)
        .applyInArrow(build_responses, MESSAGE_SCHEMA)
    )
