"""Byte-pair encoding via a lookup table of the corpus's distinct words, and decoding.

Each distinct word is tokenized only once. Word frequencies are heavily skewed, so token ids are
joined back in two ways: the most frequent words, up to a byte limit, use a map-side broadcast
join, and only occurrences of the remaining words go through a shuffle join.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.buffers import (
    Texts,
    lengths_to_offsets,
    iter_chunks,
    make_struct_array,
)
from latentrec.llm.documents import (
    KEY_TYPE,
    join_on_doc_key,
    doc_key,
    apply_in_chunks,
    lean_writes,
    settle,
    temp_column_name,
    sanitize_utf8,
)
from latentrec.llm.word_encoding import TOKEN_IDS_TYPE, WordSplitter, make_batch_encoder
from latentrec.scratch import new_scratch_path, scratch_scope, write_table
from latentrec.session import MAX_BROADCAST_BYTES, get_int_conf

# Larger chunks pre-aggregate more text, so tasks emit fewer partial counts.
_SPLIT_BYTES = 4 << 20
_BANDS_PER_DOUBLING = 64
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class _BroadcastTable:
    """An Arrow table that is broadcast and stored compressed, then decompressed once per task."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write(
                pa.record_batch(
                    [c.combine_chunks() for c in table.columns], table.schema
                )
            )
        self._shared = spark.sparkContext.broadcast(sink.getvalue())

    @cached_property
    def rows(self) -> pa.RecordBatch:
        return pa.ipc.open_stream(self._shared.value).read_next_batch()


def build_word_table(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    splitter = WordSplitter.of(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in map(
                splitter.split, iter_chunks(batch[0], batch[0], _SPLIT_BYTES)
            ):
                yield pa.record_batch(
                    {"word": split.distinct, "count": np.bincount(split.codes)}
                )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or make_batch_encoder(tokenizer_broadcast.value)
            yield batch.append_column("ids", encoder(batch["word"]))

    counts = docs.select(sanitize_utf8()).mapInArrow(
        count_words, "word string, count bigint"
    )
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return counts.mapInArrow(encode_words, "word string, count bigint, ids array<int>")


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add an ``ids`` column with each text encoded by the tokenizer defined in ``tokenizer_json``.

    No special tokens are added and nothing is truncated or padded. A special token that appears in
    a text is encoded as its id. A null text yields no ids. All rows are kept, including duplicates.
    """
    spark = docs.sparkSession
    splitter = WordSplitter.of(tokenizer_json)
    rare_col = temp_column_name("rare_ids")
    path = new_scratch_path(spark, "rare-ids")
    # Leaving this scope deletes the word table before the texts are shuffled.
    with scratch_scope(spark):
        frequent, rare = _split_by_frequency(
            settle(build_word_table(docs, tokenizer_json), "words")
        )
        with lean_writes(spark):
            rare_ids_df = write_table(
                _lookup_rare_word_ids(docs, splitter, frequent, rare), path
            )

    def merge_token_ids(texts: pa.Array, rare_ids: pa.ListArray) -> pa.ListArray:
        words, ids = frequent.rows.columns
        split = splitter.split(texts)
        indices = split.rows_in(words)[split.codes]
        rare_ids = rare_ids.flatten().cast(TOKEN_IDS_TYPE)
        indices[indices < 0] = len(ids) + np.arange(len(rare_ids))
        return split.join(pa.concat_arrays([ids, rare_ids]), indices)

    ids = apply_in_chunks(
        merge_token_ids,
        "array<int>",
        sanitize_utf8(),
        F.col(rare_col),
        size=_SPLIT_BYTES,
    )
    return (
        join_on_doc_key(docs, rare_ids_df, rare_col)
        .withColumn("ids", ids)
        .drop(rare_col)
    )


def _split_by_frequency(words: DataFrame) -> tuple[_BroadcastTable, DataFrame]:
    """Split words into a broadcast table of the most frequent and a DataFrame of the rest.

    The table is capped by the broadcast size limit. Words that occur only once are never worth
    broadcasting.
    """
    spark = words.sparkSession
    # Jitter spreads tied counts across frequency bands. There are at most a few thousand bands.
    jittered = F.col("count") + F.pmod(F.hash("word"), 256) / 256
    words = words.withColumn("band", F.floor(F.log2(jittered) * _BANDS_PER_DOUBLING))
    row_bytes = F.octet_length("word") + 4 * F.size("ids") + 8
    bands = sorted(words.groupBy("band").agg(F.sum(row_bytes)).collect(), reverse=True)
    max_bytes = get_int_conf(spark, MAX_BROADCAST_BYTES)
    n_broadcast = np.sum(np.cumsum([n_bytes for _, n_bytes in bands]) <= max_bytes)
    is_rare = F.col("band") <= (
        bands[n_broadcast].band if n_broadcast < len(bands) else -1
    )
    is_rare |= F.col("count") == 1

    table = words.filter(~is_rare).select("word", "ids").toArrow().sort_by("word")
    frequent = _BroadcastTable(
        spark, table.cast(pa.schema({"word": pa.string(), "ids": TOKEN_IDS_TYPE}))
    )
    return frequent, words.filter(is_rare).select("word", "ids")


def _lookup_rare_word_ids(
    docs: DataFrame, splitter: WordSplitter, frequent: _BroadcastTable, rare: DataFrame
) -> DataFrame:
    """Return the token ids of the rare words for each document ``key``, ordered by position."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["text"], _SPLIT_BYTES):
                split = splitter.split(chunk["text"])
                rare_idx = np.flatnonzero(
                    (split.rows_in(frequent.rows["word"]) < 0)[split.codes]
                )
                doc_idx = np.searchsorted(split.firsts, rare_idx, "right") - 1
                positions = pa.array(rare_idx - split.firsts[doc_idx], pa.int32())
                words = split.distinct.take(split.codes[rare_idx])
                keys = chunk["key"].take(doc_idx)
                yield pa.record_batch(
                    {"key": keys, "position": positions, "word": words}
                )

    texts = docs.select(doc_key().alias("key"), sanitize_utf8().alias("text"))
    occurrences = texts.mapInArrow(
        find_rare_words, f"key {KEY_TYPE}, position int, word string"
    )
    # Deduplicate with collect_set, because duplicate rows share a key.
    sorted_words = F.sort_array(F.collect_set(F.struct("position", "ids")))
    return (
        occurrences.join(rare, "word")
        .groupBy("key")
        .agg(sorted_words["ids"].alias("ids"))
    )


def build_piece_table(tokenizer_json: str) -> pa.Table:
    """Build a lookup table from each ``id`` of a byte-level tokenizer to its bytes, ``piece``."""
    config = json.loads(tokenizer_json)
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "only the ids of a byte-level tokenizer can be decoded piece by piece"
        )
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    byte_map |= {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 0x100)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )

    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    pieces = [token_to_bytes(token) for token in tokens.values()]
    return pa.table({"id": pa.array(list(tokens), pa.int32()), "piece": pieces})


def decode_ids(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """Decode each list of ``ids`` to text with a broadcast lookup in :func:`build_piece_table`.

    As in the tokenizer itself, special tokens are kept, unknown ids are skipped and invalid UTF-8
    is replaced with U+FFFD. A null list decodes to an empty string.
    """
    pieces = _BroadcastTable(spark, build_piece_table(tokenizer_json))
    return apply_in_chunks(
        lambda lists: _decode(lists, pieces.rows), "string", ids.cast("array<int>")
    )


def round_trip_digests(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """Return a struct of the ``ids``, their SHA-256 and the SHA-256 of the decoded text.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes
    the :func:`decode_ids` output as UTF-8. If the latter matches the digest of the original text,
    the encoding is lossless.
    """
    pieces = _BroadcastTable(spark, build_piece_table(tokenizer_json))

    def compute_digests(lists: pa.ListArray) -> pa.StructArray:
        packed = Texts(
            lists.flatten().to_numpy().astype("<u4").view(np.uint8),
            4 * _list_offsets(lists),
        )
        texts = Texts.of(_decode(lists, pieces.rows))
        return make_struct_array(
            ids_sha256=_sha256(packed), decoded_sha256=_sha256(texts), ids=lists
        )

    return_type = "struct<ids_sha256: string, decoded_sha256: string, ids: array<int>>"
    return apply_in_chunks(compute_digests, return_type, ids)


def _decode(lists: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    indices = pc.index_in(lists.flatten(), pieces["id"])
    token_bytes = Texts.of(pieces["piece"].take(indices).fill_null(b""))
    texts = Texts(
        token_bytes.data, token_bytes.offsets[_list_offsets(lists)]
    ).to_arrow()
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _sha256(texts: Texts) -> pa.Array:
    return pa.array([sha256(data).hexdigest() for data in texts.to_arrow().to_pylist()])


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
