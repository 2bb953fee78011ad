"""Size-bounded blocks of sorted ratings, processed as arrays and serialized as single rows."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from latentrec.functions.arrays import (
    flatten_values,
    to_list_array,
    run_lengths,
    run_starts,
)
from latentrec.operators.exchange import PLACE_BITS
from latentrec.schema import Side

_BLOCK_ARRAY_TYPES = {
    "ids": "bigint",
    "lengths": "bigint",
    "other_ids": "bigint",
    "other_slots": "int",
    "ratings": "double",
    "folds": "int",
}
BLOCK_SCHEMA = "partition int, address bigint, " + ", ".join(
    f"{name} array<{element_type}>" for name, element_type in _BLOCK_ARRAY_TYPES.items()
)


@dataclass(frozen=True)
class Block:
    """Rating histories in a CSR-like layout.

    History ``i`` belongs to ``ids[i]`` and covers ``lengths[i]`` ratings from ``starts[i]``.
    The other-side id of rating ``j`` is ``other_ids[other_slots[j]]``. ``folds`` is empty unless
    the ratings have a ``fold`` column. ``vectors`` and ``other_vectors`` are aligned with ``ids``
    and ``other_ids``.
    """

    address: int
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    other_ids: np.ndarray
    other_slots: np.ndarray
    ratings: np.ndarray
    folds: np.ndarray
    vectors: np.ndarray | None = None
    other_vectors: np.ndarray | None = None

    @classmethod
    def from_ratings(cls, ratings: pa.Table, side: Side, block_index: int) -> "Block":
        """Build a block from sorted ratings, at ``block_index`` within their ``partition``."""
        ids = ratings[side.id].to_numpy()
        lengths = run_lengths(ids)
        encoded_other_ids = ratings[side.other.id].combine_chunks().dictionary_encode()
        has_folds = "fold" in ratings.column_names
        representative_rows = np.empty(len(encoded_other_ids.dictionary), np.int64)
        representative_rows[encoded_other_ids.indices] = np.arange(len(ids))

        def extract_vectors(vector_side: Side, rows: np.ndarray) -> np.ndarray | None:
            if vector_side.vector not in ratings.column_names:
                return None
            return flatten_values(ratings[vector_side.vector].take(rows)).reshape(
                len(rows), -1
            )

        return cls(
            address=ratings["partition"][0].as_py() << PLACE_BITS | block_index,
            ids=ids[run_starts(lengths)],
            starts=run_starts(lengths),
            lengths=lengths,
            other_ids=encoded_other_ids.dictionary.to_numpy(),
            other_slots=encoded_other_ids.indices.to_numpy(),
            ratings=ratings["rating"].to_numpy(),
            folds=ratings["fold"].to_numpy() if has_folds else np.empty(0, np.int32),
            vectors=extract_vectors(side, run_starts(lengths)),
            other_vectors=extract_vectors(side.other, representative_rows),
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Block":
        arrays = {name: flatten_values(row[name]) for name in _BLOCK_ARRAY_TYPES}
        return cls(
            row["address"][0].as_py(), starts=run_starts(arrays["lengths"]), **arrays
        )

    def to_row(self) -> pa.Table:
        arrays = {name: getattr(self, name) for name in _BLOCK_ARRAY_TYPES}
        return pa.table(
            {
                "partition": pa.array([self.address >> PLACE_BITS], pa.int32()),
                "address": [self.address],
                **{
                    name: to_list_array(values, [len(values)])
                    for name, values in arrays.items()
                },
            }
        )

    @property
    def is_whole(self) -> np.ndarray:
        """Boolean mask of all histories except the first and last, which may span blocks."""
        mask = np.zeros(len(self.ids), bool)
        mask[1:-1] = True
        return mask

    def take(self, histories: np.ndarray | slice) -> "Block":
        """Select a subset of the histories, sharing the underlying rating arrays."""
        return replace(
            self,
            ids=self.ids[histories],
            starts=self.starts[histories],
            lengths=self.lengths[histories],
            vectors=self.vectors[histories],
        )

    def only(self, mask: np.ndarray) -> "Block":
        """Filter the ratings by a boolean mask, keeping histories that become empty."""
        new_offsets = np.concatenate([[0], np.cumsum(mask)])
        return replace(
            self,
            starts=new_offsets[self.starts],
            lengths=new_offsets[self.starts + self.lengths] - new_offsets[self.starts],
            other_slots=self.other_slots[mask],
            ratings=self.ratings[mask],
            folds=self.folds[mask] if len(self.folds) else self.folds,
        )

    def ends(self) -> "Block":
        """Return the first and last histories and their other-side ids, without vectors."""
        is_boundary = ~self.is_whole
        filtered = self.only(np.repeat(is_boundary, self.lengths))
        used_slots, new_slots = np.unique(filtered.other_slots, return_inverse=True)
        history_fields = (
            self.ids[is_boundary],
            filtered.starts[is_boundary],
            filtered.lengths[is_boundary],
        )
        other_fields = self.other_ids[used_slots], new_slots
        return Block(
            self.address,
            *history_fields,
            *other_fields,
            filtered.ratings,
            filtered.folds,
        )

    def counterparts(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the other side's vector for each selected rating."""
        return self.other_vectors.take(self.other_slots[rows], axis=0)
