"""Reduce each history to one vector, regardless of how many blocks it spans.

Histories fully contained in a block are reduced locally. A block's first and last histories may
continue in adjacent blocks, so for those it emits fixed-size summaries, which the id's shard merges
in order. Each summary is a partial aggregate covering up to a full block of ratings.
"""

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from latentrec.functions.arrays import run_lengths, run_starts, run_sums
from latentrec.functions.hashing import seeded_matrix
from latentrec.operators.blocks import Block
from latentrec.operators.exchange import MESSAGE_SCHEMA, Layout, Shards, unpack_messages
from latentrec.operators.histories import Histories, VectorSource, map_both_sides
from latentrec.schema import SIDES, Side
from latentrec.scratch import checkpoint


class HistoryReducer(Protocol):
    """An aggregator over histories. Every matrix has one row per complete or partial history."""

    rank: int
    result_width: int
    summary_width: int

    def whole(self, block: Block) -> np.ndarray:
        """Compute the final results for complete histories."""

    def summarise(self, block: Block) -> np.ndarray:
        """Compute the summaries of partial histories."""

    def merge(self, summaries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each run of consecutive summaries into one, with run sizes given by ``lengths``."""

    def finish(self, summaries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the final results from fully merged summaries."""


def reduce_histories(
    histories: Histories,
    reducer: HistoryReducer,
    own: VectorSource,
    other: VectorSource,
    only_cut: bool = False,
) -> Shards:
    """Lazily reduce every history that has at least one rating with both vectors.

    ``only_cut`` skips histories that are fully contained in one block.
    """
    layout = histories.layout
    job = _Reduction(reducer, histories.side, layout, only_cut)
    messages = histories.map_blocks(
        job.reduce_block, MESSAGE_SCHEMA, own, other, reducer.rank, only_ends=only_cut
    )
    return job.shards(messages)


def reduce_both_sides(
    ratings: DataFrame, reducer: HistoryReducer, seed: int, layout: Layout
) -> list[Shards]:
    """Eagerly reduce user and movie histories together, starting from their seeded vectors."""
    jobs = {side: _Reduction(reducer, side, layout, only_cut=False) for side in SIDES}

    def reduce_block(side: Side, block: Block) -> pa.Table:
        own = seeded_matrix(block.ids, side, reducer.rank, seed)
        other = seeded_matrix(block.other_ids, side.other, reducer.rank, seed)
        return jobs[side].reduce_block(replace(block, vectors=own, other_vectors=other))

    messages = checkpoint(map_both_sides(ratings, layout, reduce_block, MESSAGE_SCHEMA))
    results = (
        jobs[side].shards(messages.filter(messages.label.startswith(side.name)))
        for side in SIDES
    )
    return [replace(shards, is_stored=True) for shards in results]


@dataclass(frozen=True)
class _Reduction:
    """The map, combine and reduce steps for one side's histories.

    A final result is encoded as ``[n_ratings, result]``, and a partial aggregate as
    ``[block address, n_ratings, initial vector, summary]``.
    """

    reducer: HistoryReducer
    side: Side
    layout: Layout
    only_cut: bool

    @property
    def part_label(self) -> str:
        return f"{self.side.name} part"

    def shards(self, messages: DataFrame) -> Shards:
        if self.layout.n_shards * self.reducer.summary_width > self.layout.block_rows:
            messages = messages.mapInArrow(self.combine, MESSAGE_SCHEMA)
        return Shards(self.side, self.layout, messages, self.settle)

    def reduce_block(self, block: Block) -> pa.Table:
        complete = block.take(block.is_whole & (not self.only_cut))
        split = block.take(~block.is_whole)
        results = np.column_stack([complete.lengths, self.reducer.whole(complete)])
        addresses = np.full(len(split.ids), block.address)
        partials = np.column_stack(
            [addresses, split.lengths, split.vectors, self.reducer.summarise(split)]
        )
        return pa.concat_tables(
            [
                self.layout.to_shards(self.side.name, complete.ids, results),
                self.layout.to_shards(self.part_label, split.ids, partials),
            ]
        )

    def combine(self, batches):
        """Combine partial aggregates map-side so that a shard receives only a few per history."""
        partial_batches = []
        for batch in batches:
            is_partial = pc.equal(batch["label"], self.part_label)
            partial_batches.append(batch.filter(is_partial))
            yield pa.record_batch(
                batch.filter(pc.invert(is_partial)).columns, batch.column_names
            )
        if partial_batches:
            merged = self._merge(
                pa.Table.from_batches(partial_batches), only_neighbours=True
            )
            yield from self.layout.to_shards(self.part_label, *merged).to_batches()

    def settle(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, results = unpack_messages(
            messages, self.side.name, 1 + self.reducer.result_width
        )
        split_ids, merged = self._merge(messages, only_neighbours=False)
        _, n_ratings, vectors, summaries = self._fields(merged)
        results = np.vstack(
            [results, np.c_[n_ratings, self.reducer.finish(summaries, vectors)]]
        )
        return np.r_[ids, split_ids], results[:, 0], results[:, 1:]

    def _merge(
        self, messages: pa.Table, only_neighbours: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        width = 2 + self.reducer.rank + self.reducer.summary_width
        ids, partials = unpack_messages(messages, self.part_label, width)
        order = np.lexsort((partials[:, 0], ids))
        ids, (addresses, n_ratings, vectors, summaries) = ids[order], self._fields(
            partials[order]
        )
        adjacency_keys = addresses[:, 0] - np.arange(len(ids))
        lengths = (
            run_lengths(ids, adjacency_keys) if only_neighbours else run_lengths(ids)
        )
        starts = run_starts(lengths)
        n_ratings = run_sums(n_ratings, lengths)
        summaries = self.reducer.merge(summaries, lengths)
        return ids[starts], np.hstack(
            [addresses[starts], n_ratings, vectors[starts], summaries]
        )

    def _fields(self, partials: np.ndarray) -> list[np.ndarray]:
        return np.split(partials, [1, 2, 2 + self.reducer.rank], axis=1)
