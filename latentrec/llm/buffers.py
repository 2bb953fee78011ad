"""Text columns as contiguous NumPy byte buffers, with vectorized word and span operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from latentrec.functions.arrays import run_lengths, run_positions

# Intermediate arrays can be up to 100 times the size of the input text.
CHUNK_BYTES = 2 << 20


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = make_byte_mask(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to Arrow-style offsets: lengths 2, 3 give 0, 2, 5."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts 4, 9 and lengths 2, 1 give 4, 5, 9."""
    return np.repeat(starts, lengths) + run_positions(lengths)


def make_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(rows, size_by: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator:
    """Yield slices of ``rows``, sized by the total length of their texts or lists in ``size_by``.

    A slice exceeds ``max_size`` by at most one row.
    """
    starts = _read_offsets(size_by)[:-1]
    for start, end in pairwise(
        lengths_to_offsets(run_lengths((starts - starts[:1]) // max_size))
    ):
        yield rows.slice(start, end - start)


def _read_offsets(column: pa.Array) -> np.ndarray:
    is_large = str(column.type).startswith("large_")
    raw_offsets = np.frombuffer(column.buffers()[1], np.int64 if is_large else np.int32)
    return raw_offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


@dataclass(frozen=True)
class Spans:
    """Half-open byte ranges ``[start, end)`` in a :class:`Texts` buffer.

    Each span lies within a single text, whose index is stored in ``owners``.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.owners)

    def __add__(self, other: "Spans") -> "Spans":
        return Spans(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans within each text, sorted by start offset."""
        order = np.argsort(self.starts, kind="stable")
        text_idx = self.owners[order]
        starts = self.starts[order]
        max_ends = np.maximum.accumulate(self.ends[order])
        is_first = np.ones(len(self), bool)
        is_first[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        return Spans(
            text_idx[is_first], starts[is_first], max_ends[np.roll(is_first, -1)]
        )


@dataclass(frozen=True)
class Texts:
    """Texts packed into one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        offsets = _read_offsets(column)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, dtype: pa.DataType = pa.binary()) -> pa.Array:
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            dtype, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def count(self, text_idx: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``text_idx``."""
        return np.bincount(text_idx, minlength=len(self))

    def words(self, is_word_byte: np.ndarray) -> tuple[Spans, "Texts"]:
        """Split the texts into maximal runs of word bytes, returning their spans and contents."""
        in_word = is_word_byte[self.data]
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        text_idx = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets))
        )
        return Spans(text_idx, starts, ends), Texts(
            self.data[in_word], lengths_to_offsets(ends - starts)
        )

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with ``spans`` removed. The spans must already be merged."""
        segment_lengths = np.diff(np.c_[spans.starts, spans.ends].ravel(), prepend=0)
        segment_lengths = np.append(
            segment_lengths, len(self.data) - segment_lengths.sum()
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_removed = np.bincount(
            spans.owners, spans.ends - spans.starts, len(self)
        ).astype(np.int64)
        return Texts(self.data[keep_mask], lengths_to_offsets(self.lengths - n_removed))

    def spans_from_arrow(self, lists: pa.ListArray) -> Spans:
        """Read one list of spans per text, relative to its start. Null lists count as empty."""
        text_idx = np.repeat(np.arange(len(self)), lists.value_lengths().fill_null(0))
        starts, ends = (bounds.to_numpy() for bounds in lists.flatten().flatten())
        return Spans(
            text_idx, self.offsets[text_idx] + starts, self.offsets[text_idx] + ends
        )

    def spans_to_arrow(self, spans: Spans) -> pa.ListArray:
        base = self.offsets[spans.owners]
        start, end = (
            pa.array(bounds - base, pa.int32()) for bounds in (spans.starts, spans.ends)
        )
        return make_list_array(
            make_struct_array(start=start, end=end), self.count(spans.owners)
        )
