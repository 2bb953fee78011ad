"""Detect licenses by looking up digests of normalized text.

Matching is exact after normalization, so a license with one added or missing word is not mistaken
for the original. Documents are processed with built-in Spark functions only.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.documents import doc_key, settle
from latentrec.llm.license_texts import LONG_TEXT_DIGESTS, SPELLINGS, iter_license_texts
from latentrec.session import MAX_BROADCAST_BYTES, get_int_conf

# Require a year or symbol after "copyright" so a wrapped "copyright notice ..." line is not removed.
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n]*(?:copyright[\h:]*(?:\(c\)|[©\[<]|\d{4})|\(c\)\h*\d{4}|©).*"
    r"(?:\n[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$)?"
)
_DIGEST_ROW_BYTES = 128


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for common short licenses, headers and one-line notices."""
    entries = json.dumps(
        [
            {"license": identifier, "text": text}
            for identifier, text in iter_license_texts()
        ]
    )
    rows = F.from_json(F.lit(entries), "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder with one text file per license, named ``ID`` or ``ID.txt``."""
    identifier = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True)
    return files.select(identifier.alias("license"), F.col("value").alias("text"))


def normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines.

    Copyright lines are removed and spelling variants are standardized.
    """
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, "")
    for variant, canonical in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` each document declares, and ``is_license_text``.

    ``is_license_text`` is true if the full document matches an entry in ``catalog``. Each paragraph
    and line is also looked up, which detects notices embedded in other text. Line wrapping and
    comment markers are ignored. Null texts and texts with no match get an empty list. Rows with the
    same id and text are deduplicated.

    The default catalog is :func:`builtin_catalog` plus the long licenses in ``LONG_TEXT_DIGESTS``.
    A full-document match reports only that license, not the sample notices it contains.
    """
    catalog_digests = (
        _builtin_digests(docs.sparkSession)
        if catalog is None
        else _catalog_digests(catalog)
    )
    lines = F.col("lines")
    segments = F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    full_matches = F.collect_set(F.when(F.col("place") == 0, F.col("license")))
    licenses = F.when(F.size(full_matches) > 0, full_matches).otherwise(
        F.collect_set("license")
    )
    return (
        docs.select(
            "doc_id",
            doc_key().alias("key"),
            normalize_lines(F.col("text")).alias("lines"),
        )
        .select(
            "doc_id",
            "key",
            F.posexplode_outer(F.array_distinct(segments)).alias("place", "unit"),
        )
        .select("doc_id", "key", "place", _digest(F.col("unit")).alias("digest"))
        .filter("digest IS NOT NULL OR place = 0")
        .join(_broadcast_if_small(catalog_digests), "digest", "left")
        .groupBy("doc_id", "key")
        .agg(
            F.sort_array(licenses).alias("licenses"),
            F.bool_or(F.expr("place = 0 AND license IS NOT NULL")).alias(
                "is_license_text"
            ),
        )
        .drop("key")
    )


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of normalized text without newlines, or null if blank so it never matches."""
    is_blank = F.btrim(lines, F.lit("\n")) == ""
    return F.when(~is_blank, F.unhex(F.sha2(F.replace(lines, F.lit("\n")), 256)))


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    normalized = catalog.select(
        "license", normalize_lines(F.col("text")).alias("lines")
    )
    return normalized.select(_digest(F.col("lines")).alias("digest"), "license")


def _builtin_digests(spark: SparkSession) -> DataFrame:
    entries = [
        F.struct(
            F.unhex(F.lit(digest)).alias("digest"), F.lit(identifier).alias("license")
        )
        for identifier, digest in LONG_TEXT_DIGESTS
    ]
    long_text_digests = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*entries))
    )
    return _catalog_digests(builtin_catalog(spark)).union(long_text_digests)


def _broadcast_if_small(digests: DataFrame) -> DataFrame:
    digests = settle(digests.distinct(), "license-digests").dropna()
    can_broadcast = digests.count() * _DIGEST_ROW_BYTES <= get_int_conf(
        digests.sparkSession, MAX_BROADCAST_BYTES
    )
    return F.broadcast(digests) if can_broadcast else digests
