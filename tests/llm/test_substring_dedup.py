import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from latentrec.llm import queries
from latentrec.llm.substring_dedup import find_repeated_substrings
from latentrec.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

COLUMNS = ["doc_id", "text", "removed_spans", "kept_bytes"]


def reference_dedup(rows, min_bytes: int = 400):
    def get_byte_windows(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]

    counts = Counter(window for _, text in rows for window in get_byte_windows(text))
    for doc_id, text in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        is_removed = np.zeros(len(data), bool)
        for start, window in enumerate(get_byte_windows(text)):
            if counts[window] > 1:
                is_removed[start : start + min_bytes] = True
        runs = re.finditer(b"\x01+", is_removed.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        yield doc_id, text, spans, data[~is_removed].tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=60) | st.lists(st.integers(1, 70_000)),
    st.integers(1, 5),
)
@example([1, 2, 1, 1, 2, 1, 2, 1, 1, 2, 1, 1, 2], 80)
@example([5], 700)
def test_suffix_and_lcp_arrays_match_reference(pattern, n_repeats):
    symbols = [*pattern * n_repeats, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    adjacent_suffixes = pairwise(symbols[start:] for start in expected)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in adjacent_suffixes]

    order = suffix_array(np.array(symbols))
    assert order.tolist() == expected
    assert permuted_lcp_array(np.array(symbols), order)[order].tolist() == [
        0,
        *lcp_lengths,
    ]


def test_dedup_matches_reference_on_sample_documents(spark, data_dir, given_rows):
    expected = [
        (
            i,
            size := len(text.encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for i, text, spans, deduped in reference_dedup(given_rows)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark, odd_docs):
    text_a = generate_text(20, 200)
    text_b = generate_text(21, 200)
    boundary_rows = [(20, f"<{text_a[:400]}>"), (21, text_a[:400])]
    boundary_rows += [(22, f"<{text_b[:399]}>"), (23, f"[{text_b[:399]}]")]
    boundary_rows += [
        (24, "b" * 400),
        (25, "c" * 401),
        (26, text_b[600:800]),
        (27, text_b[800:1000]),
    ]
    boundary_rows += [(28, text_b[600:1000]), (29, "de" * 201)]
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, boundary_rows), allowMissingColumns=True
    )
    result_df = find_repeated_substrings(docs_df)
    assert_same_rows(
        result_df.select(*COLUMNS),
        reference_dedup(make_edge_case_rows() + boundary_rows),
    )


@pytest.mark.parametrize(
    "min_bytes, shard_bytes", [(1, 1000), (16, 1 << 20), (16, 300), (60, 2000)]
)
def test_splits_skewed_anchors_without_missing_duplicates(
    spark, min_bytes, shard_bytes
):
    rng = random.Random(min_bytes)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices("ab", k=length))

    passage = generate_noise(50)
    rows = [
        (n, generate_noise(n % 40) + passage + generate_noise(n % 23))
        for n in range(150)
    ]
    result_df = find_repeated_substrings(
        make_documents_df(spark, rows), min_bytes, shard_bytes
    )
    assert_same_rows(result_df.select(*COLUMNS), reference_dedup(rows, min_bytes))


def test_removes_heavily_duplicated_text_with_low_size_limits(spark, cramped):
    rows = [(n, generate_text(n if n % 3 else 0, 90)) for n in range(120)]
    result_df = find_repeated_substrings(make_documents_df(spark, rows))
    assert_same_rows(result_df.select(*COLUMNS), reference_dedup(rows))


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(find_repeated_substrings(no_docs)) == []
