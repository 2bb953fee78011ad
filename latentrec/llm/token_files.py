"""Compressed binary storage for token ids, with random access by document.

Each document is a separate Zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on a sample. Directory layout:

``dictionary``
    The Zstandard dictionary.
``frames/*.bin``
    ``MAGIC`` and the dictionary's SHA-256, then frames of little-endian ids sorted by ``doc_id``.
``index``
    Parquet: ``doc_id``, ``start``, ``n_tokens``, and the frame's ``file``, ``offset``, ``length``.
``manifest.json``
    The token id dtype and the dictionary's SHA-256. Written last.

Each task attempt writes uniquely named files and only indexed files are read, so task failures
and retries are safe. The directory must be on a file system that PyArrow can access.
"""

import hashlib
import json
import math
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latentrec.functions.arrays import to_list_array, run_lengths, run_starts, to_binary
from latentrec.llm.buffers import Texts, lengths_to_offsets, iter_chunks
from latentrec.llm.documents import doc_key, settle, sanitize_utf8
from latentrec.llm.word_encoding import CachingEncoder
from latentrec.operators.ordering import range_partition_and_sort
from latentrec.session import (
    get_default_parallelism,
    estimate_size_bytes,
    get_max_shuffle_partitions,
)
from latentrec.sources.filesystem import Folder, resolve_hadoop_path

MAGIC = b"TOKENS\x00\x01"

_TASK_BYTES = 128 << 20
_ENCODE_BATCH_BYTES = 4 << 20
_STRETCH_BYTES = 4 << 20
_READ_IDS = 1 << 21
_FRAME_COLUMNS = "n_tokens bigint, file string, offset bigint, length bigint"


@dataclass(frozen=True)
class Compression:
    """Zstandard compression settings for token files.

    The dictionary is trained on at most ``sample_docs`` texts of up to ``short_bytes`` each.
    Sampling is hash-based and affects only the compressed size, not the decoded content. The writer
    rolls over to a new file once the current one reaches ``file_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_docs: int = 2048
    short_bytes: int = 8 << 10
    file_bytes: int = 256 << 20


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a fully written directory of token files."""

    folder: str
    id_type: str
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        manifest = json.loads(Folder(spark, folder).read_text("manifest.json"))
        file_system, root = _resolve_file_system(folder := _qualify_path(spark, folder))
        with file_system.open_input_file(f"{root}/dictionary") as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder} is not the one that its manifest names"
            )
        return cls(folder, manifest["id_type"], dictionary)

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def index(self, spark: SparkSession) -> DataFrame:
        """Load the index, with one row per document. ``start`` is its global token offset."""
        schema = f"doc_id bigint, start bigint, {_FRAME_COLUMNS}"
        return spark.read.schema(schema).parquet(f"{self.folder}/index")

    def read(self, index: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids``, reading only the frames listed in ``index``.

        ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is true.
        """

        def to_column(arrays: list[np.ndarray]) -> pa.Array:
            ids = np.concatenate(arrays, dtype="<i4")
            lengths = np.int64([*map(len, arrays)])
            return to_binary(ids, lengths) if packed else to_list_array(ids, lengths)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_sizes = run_lengths(np.cumsum(batch["n_tokens"]) // _READ_IDS)
                for chunk in map(batch.slice, run_starts(chunk_sizes), chunk_sizes):
                    locations = zip(
                        *(
                            chunk[name].to_pylist()
                            for name in ("file", "offset", "length")
                        )
                    )
                    ids = to_column(list(self.frames(locations)))
                    yield chunk.select(["doc_id", "start"]).append_column("ids", ids)

        block_id = F.floor(F.col("offset") / _STRETCH_BYTES)
        ids_type = "binary" if packed else "array<int>"
        return (
            index.repartition(
                get_max_shuffle_partitions(index.sparkSession), "file", block_id
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_frames, f"doc_id bigint, start bigint, ids {ids_type}")
        )

    def frames(self, locations: Iterable[tuple[str, int, int]]) -> Iterator[np.ndarray]:
        """Yield the ids at each (file, offset, length). Training code can call this without Spark."""
        file_system, root = _resolve_file_system(self.folder)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for name, file_locations in groupby(locations, lambda location: location[0]):
            with file_system.open_input_file(f"{root}/{name}") as stream:
                if stream.read(len(self.header)) != self.header:
                    raise ValueError(f"{name} was not written with this dictionary")
                for _, offset, length in file_locations:
                    frame = stream.read_at(length, offset)
                    yield np.frombuffer(decompressor.decompress(frame), self.id_type)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    compression: Compression = Compression(),
) -> TokenFiles:
    """Tokenize each document, append the EOS token ``end_id`` and write the ids to ``folder``.

    Null text produces only ``end_id``. All rows are written, including duplicates, ordered by
    ``doc_id`` with nulls last and ties broken by text hash. Token ids take two bytes if the
    vocabulary fits, otherwise four. Raises ``FileExistsError`` if ``folder`` already contains
    token files.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).exists("dictionary"):
        raise FileExistsError(f"{folder} already holds token files")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    serializer = _Serializer(
        spark.sparkContext.broadcast(tokenizer_json), end_id, id_type
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))

    dictionary = _train_dictionary(texts, serializer, compression)
    token_files = TokenFiles(_qualify_path(spark, folder), id_type, dictionary)
    with _open_output_stream(token_files.folder, "dictionary") as stream:
        stream.write(dictionary)

    # Encoded words are cached per task, so fewer, larger tasks get a better cache hit rate.
    n_tasks = max(
        get_default_parallelism(spark),
        math.ceil(estimate_size_bytes(docs) / _TASK_BYTES),
    )
    sort_keys = [doc_key()["id"], F.isnull("doc_id"), doc_key()["hash"]]
    index = range_partition_and_sort(
        texts, sort_keys, min(n_tasks, get_max_shuffle_partitions(spark))
    ).mapInArrow(
        lambda batches: _write_frames(
            serializer.serialize(batches), token_files, compression
        ),
        f"doc_id bigint, partition int, start bigint, {_FRAME_COLUMNS}",
    )
    _with_global_offsets(settle(index, "frames")).write.parquet(
        f"{token_files.folder}/index"
    )

    manifest = {
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    Folder(spark, folder).create_text("manifest.json", json.dumps(manifest))
    return token_files


@dataclass(frozen=True)
class _Serializer:
    definition: Broadcast
    end_id: int
    id_type: str

    def serialize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with a binary ``ids`` column holding the uncompressed frame payload."""
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(self.definition.value)
            for chunk in iter_chunks(batch, batch["text"], _ENCODE_BATCH_BYTES):
                id_lists = encoder(chunk["text"])
                lengths = id_lists.value_lengths().to_numpy()
                ids = id_lists.flatten().to_numpy().astype(self.id_type)
                ids = np.insert(ids, np.cumsum(lengths), self.end_id)
                serialized = Texts(
                    ids.view(np.uint8), lengths_to_offsets(lengths + 1) * ids.itemsize
                )
                yield chunk.drop_columns("text").append_column(
                    "ids", serialized.to_arrow()
                )


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, compression: Compression
) -> bytes:
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), max(1, texts.count()))
    sample = (
        texts.filter(F.octet_length("text") <= compression.short_bytes)
        .filter(hash_bucket < compression.sample_docs)
        .distinct()
        .orderBy(hash_bucket, "text")
        .limit(compression.sample_docs)
        .mapInArrow(serializer.serialize, "doc_id bigint, ids binary")
    )
    payloads = sample.toArrow()["ids"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, payloads, k=256, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw content dictionary.
        return b"".join([MAGIC, *payloads])[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _write_frames(
    batches: Iterator[pa.RecordBatch], target: TokenFiles, compression: Compression
) -> Iterator[pa.RecordBatch]:
    """Write one partition's frames and yield its index rows, with a partition-local ``start``."""
    dictionary = zstandard.ZstdCompressionDict(target.dictionary)
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    start, batch = 0, next(batches, None)
    while batch is not None:
        name = f"frames/{batch['partition'][0].as_py():06}-{start:015}-{uuid.uuid4().hex}.bin"
        with _open_output_stream(target.folder, name) as stream:
            stream.write(target.header)
            bytes_written = 0
            while batch is not None and bytes_written < compression.file_bytes:
                frames = [compressor.compress(ids) for ids in batch["ids"].to_pylist()]
                lengths = np.int64([*map(len, frames)])
                n_tokens = (
                    Texts.of(batch["ids"]).lengths // np.dtype(target.id_type).itemsize
                )
                index = {
                    "doc_id": batch["doc_id"],
                    "partition": batch["partition"],
                    "start": start + run_starts(n_tokens),
                    "n_tokens": n_tokens,
                    "file": pa.repeat(name, len(frames)),
                    "offset": stream.tell() + run_starts(lengths),
                    "length": lengths,
                }
                bytes_written += stream.write(b"".join(frames))
                yield pa.record_batch(index)
                start, batch = start + n_tokens.sum(), next(batches, None)


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset using a prefix sum of per-partition token counts."""
    token_counts = dict(sorted(index.groupBy("partition").sum("n_tokens").collect()))
    offsets = list(zip(token_counts, accumulate(token_counts.values(), initial=0)))
    offsets = index.sparkSession.createDataFrame(
        offsets, "partition int, earlier bigint"
    )
    joined = index.join(F.broadcast(offsets), "partition")
    return joined.withColumn("start", F.expr("start + earlier")).drop(
        "partition", "earlier"
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    file_system, root = _resolve_file_system(folder)
    file_system.create_dir(posixpath.dirname(f"{root}/{name}"))
    return file_system.open_output_stream(f"{root}/{name}", compression=None)
