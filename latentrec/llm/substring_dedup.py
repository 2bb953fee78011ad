"""Exact substring deduplication using sharded suffix arrays.

A suffix array of the whole corpus does not fit in one task, so the sliding windows of ``min_bytes``
are partitioned such that identical windows always land in the same shard:

1. Each window selects an *anchor* (minimizer), a shorter substring determined only by the window's
   content. Adjacent windows usually share an anchor and are merged into a *segment*.
2. Anchors are counted by hash. A segment with a unique anchor cannot contain a duplicate.
3. The remaining segments are deduplicated, and their bytes are fetched and grouped by anchor.
   Each task builds suffix arrays over a few megabytes of groups and finds duplicates using the
   longest common prefix (LCP) array.
4. A passage that appears in many different contexts skews its anchor group. Those segments are
   reprocessed with longer anchors, until an anchor is a whole window and its group a single string.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.arrays import run_lengths, run_starts, run_sums
from latentrec.llm.buffers import (
    Spans,
    Texts,
    lengths_to_offsets,
    iter_chunks,
    make_struct_array,
)
from latentrec.llm.documents import (
    KEY_TYPE,
    SPANS_TYPE,
    join_on_doc_key,
    doc_key,
    apply_in_chunks,
    settle,
    text_bytes,
    flatten_struct,
    temp_column_name,
)
from latentrec.llm.suffix_array import permuted_lcp_array, suffix_array
from latentrec.operators.skew import lookup_join

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_BATCH = 1 << 15
_SEGMENT_WINDOWS = 512


def find_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``removed_spans`` (duplicate byte ranges) and ``kept_bytes`` (the remaining text).

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same document or a different one. All occurrences are removed, so duplicate
    rows lose their entire text if it is long enough. Matches never cross document boundaries.
    ``kept_bytes`` is binary because a span may split a multi-byte character. Null text is treated
    as empty, and no rows are dropped.

    Each suffix array covers up to twice ``shard_bytes``. This setting does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = docs.select(
        doc_key().alias("key"), text_bytes().alias("data"), F.expr("1L AS copies")
    )
    anchor_lengths = sorted({max(1, min_bytes * eighths // 8) for eighths in (2, 7, 8)})
    spans = settle(
        _find_repeated_spans(texts, min_bytes, anchor_lengths, shard_bytes), "spans"
    )

    def remove_spans(column: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
        texts = Texts.of(column)
        removed_spans = texts.spans_from_arrow(span_lists).merged()
        kept_bytes = texts.without(removed_spans).to_arrow()
        return make_struct_array(
            removed_spans=texts.spans_to_arrow(removed_spans), kept_bytes=kept_bytes
        )

    temp_col = temp_column_name("spans")
    schema = f"struct<removed_spans: {SPANS_TYPE}, kept_bytes: binary>"
    result_col = apply_in_chunks(remove_spans, schema, text_bytes(), F.col(temp_col))
    return flatten_struct(
        join_on_doc_key(docs, spans, temp_col).withColumn(temp_col, result_col),
        temp_col,
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the duplicate ``spans`` per ``key``, counting each row's ``data`` ``copies`` times."""
    segments = settle(_build_segments(texts, min_bytes, anchor_lengths[0]), "segments")
    repeated_anchors = segments.groupBy("anchor").agg(
        F.sum(F.expr("copies * n_anchors")).alias("count")
    )
    repeated_anchors = repeated_anchors.filter("count > 1").select("anchor")
    candidates = settle(
        lookup_join(segments, {"anchor": repeated_anchors}, "left_semi"), "suspects"
    )
    distinct_segments = settle(
        _fetch_distinct_segments(candidates, texts), "distinct-segments"
    )

    is_skewed = (F.col("group_bytes") > shard_bytes) & F.lit(len(anchor_lengths) > 1)
    matches = _search_shards(
        distinct_segments.filter(~is_skewed), min_bytes, shard_bytes
    )
    skewed = distinct_segments.filter(is_skewed).select(
        F.col("digest").alias("key"), "data", "copies"
    )
    if not skewed.isEmpty():
        matches = matches.union(
            _find_repeated_spans(skewed, min_bytes, anchor_lengths[1:], shard_bytes)
        )

    span = F.expr("struct(start + span.start AS start, start + span.end AS end)")
    return (
        lookup_join(
            candidates.select("digest", "key", "start"), {"digest": matches}, "inner"
        )
        .withColumn("span", F.explode("spans"))
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )


def _build_segments(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return one row per segment with its position, ``anchor`` hash and 128-bit content ``digest``."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["data"]):
                text_indices, columns = _split_into_segments(
                    Texts.of(chunk["data"]), min_bytes, anchor_bytes
                )
                source_columns = {
                    name: chunk[name].take(text_indices) for name in ("key", "copies")
                }
                yield pa.record_batch(source_columns | columns)

    fields = f"start int, length int, n_anchors int, anchor bigint, digest {KEY_TYPE}"
    eligible_texts = texts.filter(F.length("data") >= min_bytes)
    return eligible_texts.mapInArrow(
        segment_partition, f"key {KEY_TYPE}, copies bigint, {fields}"
    )


def _split_into_segments(
    texts: Texts, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    """Return each segment's source text index and columns. Texts must be at least ``min_bytes``."""
    data = texts.data.tobytes()
    anchor_offsets = _select_anchors(data, min_bytes, anchor_bytes)
    is_start = np.append(True, anchor_offsets[1:] != anchor_offsets[:-1])
    is_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    text_ends = texts.offsets[text_indices + 1]
    ends = np.minimum(
        np.append(starts[1:], len(anchor_offsets)) + min_bytes - 1, text_ends
    )
    in_bounds = starts + min_bytes <= text_ends
    starts, ends, text_indices = (
        starts[in_bounds],
        ends[in_bounds],
        text_indices[in_bounds],
    )
    anchors = (
        xxhash.xxh3_64_digest(data[pos : pos + anchor_bytes])
        for pos in anchor_offsets[starts].tolist()
    )
    anchors = np.frombuffer(b"".join(anchors), np.int64)

    # Periodic text repeats the same anchor every few bytes, so merge such runs into larger segments.
    local_starts = starts - texts.offsets[text_indices]
    run_sizes = run_lengths(text_indices, anchors)
    block_ids = (
        local_starts - np.repeat(local_starts[run_starts(run_sizes)], run_sizes)
    ) // _SEGMENT_WINDOWS
    n_anchors = run_lengths(text_indices, anchors, block_ids)
    first_indices = run_starts(n_anchors)
    starts, ends = starts[first_indices], ends[first_indices + n_anchors - 1]
    digests = (
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
    return text_indices[first_indices], {
        "start": np.int32(local_starts[first_indices]),
        "length": np.int32(ends - starts),
        "n_anchors": np.int32(n_anchors),
        "anchor": anchors[first_indices],
        "digest": make_struct_array(id=high, hash=low),
    }


def _select_anchors(data: bytes, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost candidate with the minimum prefix hash."""
    n_candidates = min_bytes - anchor_bytes + 1
    prefixes = np.ndarray(
        len(data) - anchor_bytes + 1, "<u8", data + bytes(8), strides=(1,)
    )
    unused_bits = np.uint64(8 * max(0, 8 - anchor_bytes))
    anchor_offsets = np.empty(len(data) - min_bytes + 1, np.uint32)
    for start in range(0, len(anchor_offsets), _WINDOWS_PER_BATCH):
        hashes = (
            prefixes[start : start + _WINDOWS_PER_BATCH + n_candidates - 1]
            << unused_bits
        )
        hashes *= _GOLDEN_RATIO
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_offsets[start : start + _WINDOWS_PER_BATCH] = minima & _LOW_32_BITS_MASK
    return anchor_offsets


def _fetch_distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct segments with their ``data``, ``copies`` and per-anchor ``group_bytes``."""
    distinct_segments = segments.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("origin")
    )
    group_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("group_bytes")
    )
    locations = lookup_join(
        distinct_segments, {"anchor": group_sizes}, "inner", source=segments
    ).select("*", "origin.*")
    data = F.substring("data", F.col("start") + 1, "length").alias("data")
    joined = texts.select("key", "data").join(locations.drop("origin"), "key")
    return joined.select("anchor", "group_bytes", "digest", "copies", data)


def _search_shards(segments: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return, for each segment ``digest``, the ``spans`` duplicated within its anchor group."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_groups = run_lengths(
                run_starts(batch["group_bytes"].to_numpy()) // shard_bytes
            )
            for shard in map(batch["members"].slice, run_starts(n_groups), n_groups):
                digests, copies, data = shard.flatten().flatten()
                texts = Texts.of(data)
                spans = _find_repeated_windows(texts, copies.to_numpy(), min_bytes)
                result = pa.record_batch(
                    {"digest": digests, "spans": texts.spans_to_arrow(spans)}
                )
                yield result.take(np.unique(spans.owners))

    # Use collect_set because duplicate input rows each produce a copy of the segment in the join.
    members = F.collect_set(F.struct("digest", "copies", "data")).alias("members")
    groups = segments.groupBy("anchor", "group_bytes").agg(members)
    return groups.mapInArrow(search_partition, f"digest {KEY_TYPE}, spans {SPANS_TYPE}")


def _find_repeated_windows(texts: Texts, copies: np.ndarray, min_bytes: int) -> Spans:
    """Return the byte spans covered by duplicate windows, weighting each text by ``copies``."""
    # Reserve symbol 1 as the text terminator and 0 as the end-of-shard sentinel.
    symbols = np.append(
        np.insert(texts.data + np.uint16(2), texts.offsets[1:], 1), np.uint16(0)
    )
    suffixes = suffix_array(symbols)
    is_new_window = permuted_lcp_array(symbols, suffixes)[suffixes] < min_bytes

    n_windows = texts.lengths - min_bytes + 1
    run_sizes = np.c_[n_windows, np.full(len(texts), min_bytes)].ravel()
    weights = np.c_[copies.clip(max=2), np.zeros(len(texts))].ravel().astype(np.int32)
    weights = np.append(np.repeat(weights, run_sizes), np.int32(0))
    group_sizes = np.diff(np.flatnonzero(is_new_window), append=len(suffixes))
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffixes] = np.repeat(
        run_sums(weights[suffixes], group_sizes) > 1, group_sizes
    )

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_indices = (
        np.searchsorted(lengths_to_offsets(texts.lengths + 1), starts, "right") - 1
    )
    return Spans(
        text_indices, starts - text_indices, ends - text_indices + min_bytes - 1
    ).merged()
