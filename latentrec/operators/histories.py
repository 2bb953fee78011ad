"""Ordered per-user or per-movie rating histories, split into blocks of bounded size.

Ratings are globally sorted by id and then in training order, and the sorted rows are split into
blocks. Block sizes therefore stay balanced regardless of key skew, and a long history spans
multiple blocks. Ratings are shuffled once, without vectors; a block receives each vector it needs
once, no matter how many of its ratings use it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from latentrec.functions.arrays import flatten_values, find_indices, rechunk
from latentrec.functions.hashing import seeded_matrix
from latentrec.operators.blocks import BLOCK_SCHEMA, Block
from latentrec.operators.exchange import (
    ADDRESS_COLUMNS,
    MESSAGE_SCHEMA,
    Layout,
    Shards,
    serve_vector_requests,
    group_by_address,
    pack_messages,
    unpack_messages_into,
)
from latentrec.operators.ordering import range_partition_and_sort
from latentrec.schema import SIDES, Side
from latentrec.scratch import checkpoint

_ROWS_PER_BATCH = 1 << 15


def history_order(side: Side) -> list[str]:
    """Return the sort columns that define the training order of a user's or movie's ratings."""
    return ["rated_at", side.other.id, "rating"]


@dataclass(frozen=True)
class VectorSource:
    """The source of one side's vectors: a factor table or the output of an earlier training step.

    An id missing from ``source`` gets its seeded initial vector. Without a ``seed``, it gets a
    zero vector if ``or_zeros`` is set; otherwise its ratings are dropped.
    """

    source: DataFrame | Shards | None = None
    seed: int | None = None
    or_zeros: bool = False

    def for_ids(
        self, ids: np.ndarray, side: Side, messages: pa.Table | None, rank: int
    ) -> np.ndarray:
        """Return a vector for each id, given the ``messages`` received from the source."""
        return _resolve_vectors(ids, side, messages, self, rank)[0]


class Histories:
    """One side's valid ratings, prepared for block-wise processing.

    ``ratings`` is read more than once, so it should be cheap to compute. A ``fold`` column is
    passed through to the blocks, as are both vector columns if already present. ``order``
    overrides the default sort order within a history. Histories that exchange vectors must share
    a ``layout``.
    """

    def __init__(
        self,
        ratings: DataFrame,
        side: Side,
        layout: Layout | None = None,
        order: Sequence[str] | None = None,
    ):
        order = [side.id, *(history_order(side) if order is None else order)]
        keep_columns = {
            *order,
            side.other.id,
            "rating",
            "fold",
            side.vector,
            side.other.vector,
        }
        ratings = ratings.select(
            *(name for name in ratings.columns if name in keep_columns)
        )
        self.side = side
        self.layout = layout or Layout.of(ratings)
        self._sorted = range_partition_and_sort(
            ratings, order, self.layout.n_partitions
        )
        self._stored: DataFrame | None = None

    def store(self) -> "Histories":
        """Eagerly sort the ratings and checkpoint the blocks for reuse."""
        if self._stored is None:
            self._stored = checkpoint(self.map_sorted(Block.to_row, BLOCK_SCHEMA))
        return self

    @contextmanager
    def cached(self) -> Iterator["Histories"]:
        """Cache the blocks on the executors so that repeated passes shuffle only vectors."""
        self._blocks.persist()
        self._requests.persist()
        try:
            yield self
        finally:
            self._requests.unpersist()
            self._blocks.unpersist()

    def map_blocks(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        own: VectorSource,
        other: VectorSource,
        rank: int,
        only_ends: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to every block, with both sides' vectors attached.

        ``only_ends`` skips histories fully contained in a block and generates no vectors for them.
        """
        side = self.side
        # Tasks need only the fallback settings for missing ids; a DataFrame cannot be serialized.
        own_fallback = replace(own, source=None)
        other_fallback = replace(other, source=None)

        def process(block: Block, messages: pa.Table | None = None) -> pa.Table:
            if block.vectors is not None:
                return func(block)
            block = block.ends() if only_ends else block
            x, known = _resolve_vectors(block.ids, side, messages, own_fallback, rank)
            y, other_known = _resolve_vectors(
                block.other_ids, side.other, messages, other_fallback, rank
            )
            block = replace(block, vectors=x, other_vectors=y)
            if not (known.all() and other_known.all()):
                block = block.only(
                    np.repeat(known, block.lengths) & other_known[block.other_slots]
                )
            return func(block.take(block.lengths > 0))

        if own.source is not None or other.source is not None:
            vector_messages = self.store()._deliveries(own.source, other.source)
            cogrouped = group_by_address(self._blocks).cogroup(
                group_by_address(vector_messages)
            )
            return cogrouped.applyInArrow(
                lambda row, msgs: process(Block.from_row(row), msgs), schema
            )
        if self._stored is not None:
            blocks = group_by_address(self._blocks)
            return blocks.applyInArrow(lambda row: process(Block.from_row(row)), schema)
        return self.map_sorted(process, schema)

    def map_sorted(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block directly after the sort, without fetching vectors."""
        side = self.side
        block_rows = self.layout.block_rows

        def process_partition(batches):
            for block_index, ratings in enumerate(rechunk(batches, block_rows)):
                yield from func(
                    Block.from_ratings(ratings, side, block_index)
                ).to_batches()

        return self._sorted.mapInArrow(process_partition, schema)

    @cached_property
    def _blocks(self) -> DataFrame:
        """One row per block, co-partitioned with its vector messages."""
        return self.layout.send(self.store()._stored).sortWithinPartitions(
            *ADDRESS_COLUMNS
        )

    @cached_property
    def _requests(self) -> DataFrame:
        """Request messages, already shuffled, telling each shard which blocks need which ids."""
        side, layout = self.side, self.layout

        def build_requests(row):
            block = Block.from_row(row)
            return pa.concat_tables(
                layout.to_shards(
                    s.name, ids, np.full((len(ids), 1), float(block.address))
                )
                for s, ids in ((side, block.ids), (side.other, block.other_ids))
            )

        requests = group_by_address(self._blocks).applyInArrow(
            build_requests, MESSAGE_SCHEMA
        )
        return layout.send(requests).sortWithinPartitions(*ADDRESS_COLUMNS)

    def _deliveries(self, *sources: DataFrame | Shards | None) -> DataFrame:
        """Return messages, already shuffled, with the vectors each block needs from both sides."""
        messages = [
            fetch_vectors_from_table(
                self._stored.selectExpr("address", f"explode({ids}) AS id"), s, source
            )
            for s, ids, source in zip(
                (self.side, self.side.other), ("ids", "other_ids"), sources
            )
            if isinstance(source, DataFrame)
        ]
        if sharded := [source for source in sources if isinstance(source, Shards)]:
            if any(source.layout != self.layout for source in sharded):
                raise ValueError("histories that exchange vectors must share a layout")
            messages.append(serve_vector_requests(self._requests, sharded))
        return self.layout.send(reduce(DataFrame.union, messages))


def map_both_sides(
    ratings: DataFrame,
    layout: Layout,
    func: Callable[[Side, Block], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the blocks of both sides, without vectors, using a single sort."""
    unpivot = "stack(2, 'user', user_id, movie_id, 'item', movie_id, user_id) AS (side, id, other)"
    stacked = ratings.selectExpr(unpivot, "rated_at", "rating")

    def process_partition(batches):
        block_indices = count()
        for chunk in rechunk(batches, layout.block_rows):
            for side in sorted(SIDES, key=lambda side: side.name):
                if len(rows := chunk.filter(pc.equal(chunk["side"], side.name))):
                    rows = rows.rename_columns({"id": side.id, "other": side.other.id})
                    yield from func(
                        side, Block.from_ratings(rows, side, next(block_indices))
                    ).to_batches()

    order = ["side", "id", "rated_at", "other", "rating"]
    return range_partition_and_sort(stacked, order, layout.n_partitions).mapInArrow(
        process_partition, schema
    )


def fetch_vectors_from_table(
    requests: DataFrame, side: Side, table: DataFrame
) -> DataFrame:
    """Join (``address``, ``id``) requests to a factor table and return the vectors as messages."""

    def pack_batches(batches):
        for rows in rechunk(batches, _ROWS_PER_BATCH):
            addresses = rows["address"].to_numpy()
            ids = rows["id"].to_numpy()
            vectors = flatten_values(rows["factors"]).reshape(len(rows), -1)
            yield from pack_messages(side.name, addresses, ids, vectors).to_batches()

    matched = requests.join(table.selectExpr(f"{side.id} AS id", "factors"), "id")
    return matched.mapInArrow(pack_batches, MESSAGE_SCHEMA)


def _resolve_vectors(
    ids: np.ndarray,
    side: Side,
    messages: pa.Table | None,
    fallback: VectorSource,
    rank: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a vector for each id, and a mask of the ids resolved by a message or the fallback."""
    vectors = np.zeros((len(ids), rank))
    known = np.zeros(len(ids), bool)
    if messages is not None:
        known[unpack_messages_into(vectors, ids, messages, side.name)] = True
    if fallback.seed is not None and not known.all():
        vectors[~known] = seeded_matrix(ids[~known], side, rank, fallback.seed)
    return vectors, known | (fallback.seed is not None or fallback.or_zeros)
