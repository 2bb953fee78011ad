"""Queries that run each text operator on a directory of tables and return per-document metrics.

Checksums allow results to be compared across runs or tools without transferring the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm import bpe
from latentrec.llm.decontamination import find_contamination
from latentrec.llm.documents import text_bytes
from latentrec.llm.licenses import scan_licenses
from latentrec.llm.line_dedup import find_repeated_chunks
from latentrec.llm.quality import assess_quality
from latentrec.llm.sharding import Shards, reshard, row_size
from latentrec.llm.simhash import near_duplicate_groups
from latentrec.llm.substring_dedup import find_repeated_substrings
from latentrec.llm.token_files import TokenFiles, write_token_files
from latentrec.llm.word_encoding import read_tokenizer
from latentrec.scratch import new_shared_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares, and whether it is itself a license text."""
    return scan_licenses(_read_texts(spark, data_dir))


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, the token count, and digests of the ids and the decoded text."""
    digests = bpe.round_trip_digests(docs.sparkSession, F.col("ids"), tokenizer_json)
    encoded_df = bpe.encode(docs.select("doc_id", "text"), tokenizer_json)
    encoded_df = encoded_df.select("doc_id", digests.alias("digests"))
    return encoded_df.select(
        "doc_id", _array_size("digests.ids").alias("n_tokens"), "digests.*"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return encode_and_decode(_read_texts(spark, data_dir), tokenizer_json).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and the items it matches."""
    matches_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and its language's reference distributions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs).drop("text", "lang")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to compressed files, read them back and return per-document checksums."""
    output_dir = output_dir or new_shared_path(spark, "tokens")
    tokenizer_json = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(_read_texts(spark, data_dir), output_dir, tokenizer_json, end_id)
    token_files = TokenFiles.open(spark, output_dir)
    tokens_df = token_files.read(token_files.index(spark), packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sequences of lines that appear earlier in the corpus."""
    return find_repeated_chunks(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(_array_size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        _array_size("removed_lines").alias("n_removed_lines"),
        F.col("clean_text").alias("text"),
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Reshard the documents into shards of equal byte size and return each row's location."""
    output_dir = output_dir or new_shared_path(spark, "shards")
    reshard(Shards.adopt(spark, f"{data_dir}/documents.parquet"), n_shards, output_dir)
    sharded_df = Shards.open(spark, output_dir).read()
    return sharded_df.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings, and hash the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("bigint")
    return find_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
