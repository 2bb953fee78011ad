"""Near-duplicate detection using SimHash and an inverted index on fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
Indexing on a single position and byte would put 1/256 of the corpus in every bucket, so bucket keys
combine three positions: a pair that matches in ``8 - d`` bytes matches in three of the first
``d + 3``, and therefore shares a bucket. Candidate pairs in a bucket are filtered by their number
of matching bytes, then verified by exact Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.arrays import flatten_values, run_positions
from latentrec.llm.buffers import iter_chunks
from latentrec.llm.documents import (
    NULL_ID_SENTINEL,
    doc_key,
    apply_in_chunks,
    settle,
    text_bytes,
    temp_column_name,
)
from latentrec.operators.components import connected_components, union_components
from latentrec.operators.skew import lookup_join

SEED = 42
_FINGERPRINT_BYTES = 8
_BUCKET_KEY_BYTES = 3
_MAX_BATCH_VALUES = 1 << 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a binary column as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text shorter than a
    shingle is treated as one shingle, and a text without words has fingerprint zero.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)
        )
        bit_weights = np.zeros(64, np.int64)
        while len(chunk := np.fromiter(islice(hashes, _MAX_BATCH_VALUES), np.uint64)):
            bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
            bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
        return np.packbits(bit_weights > 0).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_in_chunks(hash_batch, "bigint", text)


def links(
    fingerprints_df: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the distinct near-duplicate ``fingerprint`` values.

    Pairs are never materialized as rows: each task returns a spanning forest of the pairs it finds,
    which preserves the connected components. To handle skew from many near duplicates, a bucket
    larger than ``block_size`` is split into blocks that are compared pairwise in separate tasks.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "fingerprints are only sure to share a byte up to a distance of 7"
        )
    postings_df = fingerprints_df.select(
        "fingerprint", F.explode(_bucket_keys(max_distance)).alias("list")
    )
    shared_buckets_df = settle(
        postings_df.groupBy("list").count().filter("count > 1"), "shared-lists"
    )
    n_blocks = F.ceil(F.col("count") / block_size)
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    block_pairs_df = (
        lookup_join(postings_df, {"list": shared_buckets_df}, "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .filter((block != other_block) | (n_blocks == 1))
        .groupBy("list", F.least(block, other_block), F.greatest(block, other_block))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in iter_chunks(
                batch["members"], batch["members"], _MAX_BATCH_VALUES
            ):
                yield _spanning_forest(buckets, max_distance)

    return block_pairs_df.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _bucket_keys(max_distance: int) -> Column:
    """Return a fingerprint's bucket keys.

    Each key packs the index of a combination of byte positions, then the bytes at those positions.
    """
    n_key_bytes = min(_BUCKET_KEY_BYTES, _FINGERPRINT_BYTES - max_distance)

    def append_byte(key: Column, position: int) -> Column:
        return key * 256 + F.shiftright("fingerprint", 8 * position).bitwiseAND(
            255
        ).cast("int")

    position_sets = enumerate(
        combinations(range(max_distance + n_key_bytes), n_key_bytes)
    )
    return F.array(
        *(reduce(append_byte, positions, F.lit(i)) for i, positions in position_sets)
    )


def _spanning_forest(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of each bucket's near duplicates, comparing at increasing offsets."""
    members = flatten_values(buckets)
    lengths = buckets.value_lengths().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    n_following = np.repeat(lengths, lengths) - run_positions(lengths) - 1
    left = np.arange(len(members))
    for offset in range(1, lengths.max()):
        left = left[n_following[left] >= offset]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = union_components(roots, node_ids[verified], node_ids[verified + offset])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component; it is null only if no document in
    the component has an id. Null and empty texts are treated as duplicates of each other.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.coalesce(F.nullif("leader.id", F.lit(NULL_ID_SENTINEL)), "doc_id").alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each of the :func:`near_duplicate_groups`."""
    grouped_df = _assign_representatives(docs, shingle_words, max_distance)
    key_col = temp_column_name("key")
    duplicates_df = settle(
        grouped_df.filter("key != leader").select(F.col("key").alias(key_col)), "copies"
    )
    unique_df = docs.withColumn(key_col, doc_key()).dropDuplicates([key_col])
    return unique_df.join(duplicates_df.distinct(), key_col, "left_anti").drop(key_col)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and its group's representative (the minimum key) as ``leader``."""
    fingerprints_df = docs.select(
        "doc_id",
        doc_key().alias("key"),
        fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
    )
    fingerprints_df = settle(fingerprints_df, "fingerprints")
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    distinct_df = settle(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct",
    )
    labels_df = connected_components(settle(links(distinct_df, max_distance), "links"))
    labeled_df = distinct_df.join(labels_df.toDF("fingerprint", "label"), "fingerprint")
    representatives_df = settle(
        labeled_df.groupBy("label").agg(F.min("first").alias("leader")), "leaders"
    )
    assigned_df = lookup_join(
        labeled_df, {"label": representatives_df}, source=labels_df
    ).select("fingerprint", "leader")
    groups_df = distinct_df.join(assigned_df, "fingerprint", "left")
    groups_df = groups_df.select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup_join(fingerprints_df, {"fingerprint": settle(groups_df, "groups")})
