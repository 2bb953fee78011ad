"""Removing runs of lines that occur more than once in the corpus, with built-in functions only.

A text is cut into chunks wherever a rolling hash of the last few lines' hashes is divisible by the
wanted chunk length. A cut depends on nothing but those lines, so a passage is cut at the same
places whatever precedes it, and its inner chunks are equal wherever it occurs.

Those cuts alone would miss short passages, the ends of long ones and lines between two cuts. So
the shortest removable run from every line that is not blank is a chunk too. These overlap, and
cover any repeated passage from its first such line to its last, whatever surrounds it.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.llm.documents import (
    join_on_doc_key,
    prevent_filter_pushdown,
    doc_key,
    settle,
    flatten_struct,
    temp_column_name,
)
from latentrec.operators.skew import lookup_join


@dataclass(frozen=True)
class Chunking:
    """Cuts depend on ``window_lines`` and fall every ``mean_lines`` on average.

    A chunk with fewer than ``min_lines`` lines that are not blank is never removed by itself.
    """

    window_lines: int = 2
    mean_lines: int = 3
    min_lines: int = 2

    def __post_init__(self):
        if min(self.window_lines, self.mean_lines, self.min_lines) < 1:
            raise ValueError("all numbers of lines must be at least 1")


def line_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """The ``hash``, document ``key``, and ``first`` and ``last`` line of each removable chunk."""
    lines = F.col("lines")
    lasts = F.col("lasts")
    filled = F.col("filled")

    def is_filled(line: Column) -> Column:
        return lines[line].rlike(r"\S")

    def has_blank_end(first: Column, last: Column) -> Column:
        return ~is_filled(first) | ~is_filled(last)

    def ends_chunk(line: Column) -> Column:
        rolling = _rolling_hash(F.col("hashes"), line, chunking.window_lines)
        return (F.pmod(rolling, chunking.mean_lines) == 0) | (
            line == F.size("hashes") - 1
        )

    def chunk(first: Column, last: Column) -> Column:
        hashes = F.transform(
            F.sequence(first, last), lambda line: F.col("hashes")[line]
        )
        return F.struct(
            first.alias("first"), last.alias("last"), F.xxhash64(hashes).alias("hash")
        )

    def shortest(first: Column, number: Column) -> Column:
        last = F.get(filled, number + chunking.min_lines - 1)
        return F.when(last.isNotNull(), chunk(first, last))

    def longer(first: Column, last: Column) -> Column:
        # A chunk that is also a shortest one is left out here, or it would count as its own repeat.
        n_filled = F.size(F.filter(F.sequence(first, last), is_filled))
        is_longer = (
            n_filled + has_blank_end(first, last).cast("int") > chunking.min_lines
        )
        return F.when(is_longer, chunk(first, last))

    def between_cuts(last: Column, number: Column) -> Column:
        return longer(F.coalesce(F.get(lasts, number - 1) + 1, F.lit(0)), last)

    # An entire text is a chunk if it has blank lines at an end, so that its copies lose those too.
    ends = F.lit(0), F.size(lines) - 1
    entire = F.when((F.size(lasts) > 1) & has_blank_end(*ends), longer(*ends))
    sizes = (
        F.transform(filled, shortest),
        F.transform(lasts, between_cuts),
        F.array(entire),
    )
    return (
        docs.select(doc_key().alias("key"), _lines().alias("lines"))
        .withColumn("hashes", F.transform(lines, lambda line: F.xxhash64(line)))
        .withColumn("lasts", F.filter(_line_numbers(lines), ends_chunk))
        .withColumn("filled", F.filter(_line_numbers(lines), is_filled))
        .select("key", F.inline(F.array_compact(F.concat(*sizes))))
    )


def find_repeated_lines(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """For each document ``key``, the numbers from 0 of its ``lines`` in chunks that came earlier.

    Only hashes are counted. The text of a chunk is fetched if its hash repeats, and is compared
    byte for byte with the occurrence that stays, so a collision removes nothing.
    """
    chunks = settle(line_chunks(docs, chunking), "chunks")
    repeated = settle(
        chunks.groupBy("hash").count().filter("count > 1").select("hash"), "repeated"
    )
    suspects = lookup_join(chunks, {"hash": repeated}, "left_semi").groupBy("key")
    suspects = suspects.agg(
        F.collect_set(F.struct("first", "last", "hash")).alias("chunks")
    )

    def with_text(chunk: Column) -> Column:
        # Using the lines twice keeps the optimiser from splitting the text again for every chunk.
        numbers = F.sequence(
            chunk["first"], F.least(chunk["last"], F.size("lines") - 1)
        )
        return chunk.withField("text", _join_lines(F.col("lines"), numbers))

    fetched = (
        join_on_doc_key(
            docs.select("doc_id", "text"),
            settle(suspects, "suspects"),
            "chunks",
            "inner",
        )
        .select(doc_key().alias("key"), "chunks", _lines().alias("lines"))
        .select("key", F.inline(F.transform("chunks", with_text)))
    )
    return _find_duplicate_chunk_lines(settle(fetched, "chunk-texts"))


def _find_duplicate_chunk_lines(chunks: DataFrame) -> DataFrame:
    start, end = (
        F.struct("key", F.col(line).alias("line")) for line in ("first", "last")
    )
    originals = (
        chunks.groupBy("hash", "text")
        .agg(F.min(end).alias("end"))
        .groupBy("hash")
        .agg(F.collect_list(F.struct("text", "end")).alias("originals"))
    )

    def precedes(original: Column) -> Column:
        return (original["text"] == F.col("text")) & (original["end"] < start)

    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    return (
        lookup_join(chunks, {"hash": settle(originals, "originals")}, "inner")
        .filter(F.exists("originals", precedes))
        .groupBy("key")
        .agg(F.sort_array(covered).alias("lines"))
    )


def find_repeated_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Add ``removed_lines``, numbered from 0, and ``clean_text``, which is the text without them.

    Lines end at line feeds. Of equal chunks the first stays, by ``doc_id`` and then by line, with
    missing ids last. Every row is kept, even if nothing is left of it, and a null text stays null.
    Rows equal in id and text are one document, so they do not repeat each other. Nor does a chunk
    repeat one that it overlaps.
    """
    name = temp_column_name("found")
    return flatten_struct(_with_repeated_lines(docs, chunking, name), name)


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Cut what :func:`find_repeated_chunks` finds, and drop documents that are left blank by it."""
    name = temp_column_name("found")
    found = F.col(name)
    return (
        prevent_filter_pushdown(_with_repeated_lines(docs, chunking, name), name)
        .filter(
            (F.size(found["removed_lines"]) == 0) | found["clean_text"].rlike(r"\S")
        )
        .withColumn("text", found["clean_text"])
        .drop(name)
    )


def _with_repeated_lines(docs: DataFrame, chunking: Chunking, name: str) -> DataFrame:
    lines = temp_column_name("lines")
    staying = F.array_except(_line_numbers(F.col(lines)), name)
    found = F.struct(
        F.coalesce(name, F.array()).alias("removed_lines"),
        F.coalesce(_join_lines(F.col(lines), staying), "text").alias("clean_text"),
    )
    return (
        join_on_doc_key(
            docs, settle(find_repeated_lines(docs, chunking), "repeated-lines"), name
        )
        .withColumn(lines, F.when(F.isnotnull(name), _lines()))
        .withColumn(name, found)
        .drop(lines)
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _line_numbers(lines: Column) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _join_lines(lines: Column, numbers: Column) -> Column:
    return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")


def _rolling_hash(hashes: Column, last: Column, window: int) -> Column:
    """A cyclic polynomial: each hash in the window is rotated by its age, and all are XORed."""

    def rotated(age: int) -> Column:
        value = F.coalesce(F.get(hashes, last - age), F.lit(0))
        return F.shiftleft(value, age).bitwiseOR(F.shiftrightunsigned(value, 64 - age))

    return reduce(
        lambda total, value: total.bitwiseXOR(value), map(rotated, range(window))
    )
