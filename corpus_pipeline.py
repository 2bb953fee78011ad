"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.decontamination import decontaminate
from latentrec.llm.documents import lean_writes
from latentrec.llm.line_dedup import remove_repeated_chunks
from latentrec.llm.quality import drop_low_quality
from latentrec.llm.queries import BYTE_TOKENIZER, encode_and_decode, read_table
from latentrec.llm.simhash import drop_near_duplicates
from latentrec.llm.word_encoding import read_tokenizer
from latentrec.scratch import new_shared_path, scratch_scope, write_table
from latentrec.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or statistical outliers in their language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, and drop documents left blank."""
    return _refresh_char_count(remove_repeated_chunks(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the ``benchmark`` table, and drop mostly contaminated documents."""
    return _refresh_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute digests of its token ids and decoded text."""
    return encode_and_decode(docs, read_tokenizer(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a directory named after its stage."""
    output_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            with lean_writes(spark):
                docs = write_table(result, f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
