"""Synthetic test data: random text and edge-case rows."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = "the of and to a in is that it for was on with as".split()
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi".split()

# Names that collide with the operators' output and intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key hash count ids kept n_words N_HIT fingerprint lines data spans shard slot row path index"
    " start clean_text removed_lines removed_spans partition part pos id place digest a.b `q`"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=3)) + rng.choice(
            ["", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def generate_lines(seed: int, n_lines: int) -> str:
    return "\n".join(
        generate_text(1000 * seed + line_no, 8) for line_no in range(n_lines)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, duplicate and extreme ids, and null, blank, duplicate, non-ASCII and long texts.
    """
    shared_passage = generate_lines(1, 30)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\r\v\f\n"),
        (3, "Two words"),
        (4, "TWO\n\twords "),
        (5, generate_text(5, 300)),
        (6, generate_text(5, 300)),
        (7, generate_text(5, 300) + " more"),
        (8, generate_text(8, 200)),
        (8, generate_text(8, 200)),
        (9, generate_text(9, 120)),
        (9, generate_text(10, 120)),
        (None, generate_text(11, 150)),
        (None, generate_text(12, 150)),
        (None, generate_text(9, 120)),
        (None, None),
        (10, f"{generate_lines(2, 3)}\n{shared_passage}\n{generate_lines(3, 2)}"),
        (11, f"{generate_lines(4, 7)}\n{shared_passage}\n"),
        (
            12,
            "Ærø İstanbul ΟΔΟΣ straße 東京\u3000都 a\u00a0b \u2028 😀x\x00y e\u0301 "
            * 20,
        ),
        (13, "a" * 3000),
        (14, "same line\n" * 500),
        (-(1 << 62), generate_lines(5, 4000)),
        (1 << 62, "x\r\ny\r\nx\r\n# $ % & | < > *"),
    ]


def make_documents_df(spark: SparkSession, rows, lang: str | None = "en") -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    langs = pa.array([row[2] if len(row) > 2 else lang for row in rows], pa.string())
    table = pa.table({"doc_id": ids, "text": texts, "lang": langs})
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
