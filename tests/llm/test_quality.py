import re
from collections import Counter

import numpy as np
import pytest

from latentrec.llm import queries
from latentrec.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon,
    learn_references,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    COMMON_WORDS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(doc_id, text) -> tuple:
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_jensen_shannon_matches_hand_computed_distances():
    distances = jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 5], [0, 1, 1]]), [0.5, 0.5, 0]
    )
    assert distances == pytest.approx([0, 1, 0.5**0.5])


def test_sample_documents_match_reference_metrics_and_labels(
    spark, data_dir, given_rows
):
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in given_rows],
    )

    labeled_df = quality_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(labeled_df.filter("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 0
    )


def test_edge_case_rows_match_reference_metrics(odd_docs):
    quality_df = assess_quality(odd_docs)
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in make_edge_case_rows()],
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_drops_only_low_quality_documents_even_when_heavily_duplicated(spark):
    text = generate_text(99, 400)
    valid_rows = [(n, generate_text(n, 50 + 20 * n), "en") for n in range(30)]
    valid_rows += [(30 + n, generate_text(n, 200)[::-1], "ne") for n in range(12)]
    valid_rows += [
        (50, text, None),
        (51, text[::-1], None),
        (52, text.upper(), "no reference"),
    ]
    valid_rows += [
        (53, text[::-1], "en"),
        (54, f"{generate_text(54, 60)} {text[::-1]}", "en"),
    ]
    # These texts are deliberately corrupted for the test.
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " ## "),
        " ".join(word for word in text.split() if word not in COMMON_WORDS),
        " ".join(map(str, range(300))),
        text.translate(str.maketrans("aeiot", "qxyzk")),
        *[generate_text(98, 400).upper()] * 60,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, valid_rows + list(enumerate(low_quality_texts, 100)))
    )

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.filter("kept = 'mine'").select("doc_id", "text", "lang"), valid_rows
    )


def test_learned_reference_has_most_frequent_words_and_is_reusable(spark):
    (reference,) = learn_references(
        make_documents_df(spark, [(n, generate_text(n, 300)) for n in range(20)])
    )
    assert set(reference.words[: len(COMMON_WORDS)]) == set(COMMON_WORDS)
    assert sum(reference.word_shares) == pytest.approx(1)

    unseen_df = make_documents_df(
        spark, [(1, generate_text(50, 90)), (2, generate_text(51, 90).upper())]
    )
    assert collect_rows(
        drop_low_quality(unseen_df, references=[reference]).select("doc_id")
    ) == [(1,)]


def test_learn_references_counts_duplicate_texts_once(spark):
    rows = [(n, generate_text(n, 100)) for n in range(12)]
    duplicates = [(100 + n, generate_text(0, 100)) for n in range(40)]

    (reference,) = learn_references(make_documents_df(spark, rows + duplicates))
    assert [reference] == learn_references(make_documents_df(spark, rows))
    assert [reference] != learn_references(make_documents_df(spark, rows[1:]))


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(assess_quality(no_docs)) == []
