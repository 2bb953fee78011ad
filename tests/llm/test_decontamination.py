import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latentrec.llm import queries
from latentrec.llm.decontamination import MatchLimits, decontaminate, find_contamination
from latentrec.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(rows, items, limits: MatchLimits = MatchLimits()):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            size = min(
                limits.window_words, math.ceil(limits.item_coverage * len(words))
            )
            for start in range(len(words) - size + 1):
                ngram_index[words[start : start + size]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, text, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        )


def make_items_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def run_contamination_check(docs_df, items, *options):
    result_df = find_contamination(
        docs_df, make_items_df(docs_df.sparkSession, items), *options
    )
    return result_df.select("doc_id", "text", "n_words", "n_hit", "item_ids")


@given(st.lists(st.text("abc", max_size=12)), st.text("abc", max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, text):
    sequences = [*sequences, "a", "b", "c"]
    automaton = SuffixAutomaton.of([sequence.encode() for sequence in sequences])
    tokens = np.int32(list(text.encode()))
    lengths, _ = automaton.stream(tokens, np.array([0]), np.array([len(text)]))

    def longest_match_length(end: int) -> int:
        return max(
            n for n in range(end + 1) if text[end - n : end] in " ".join(sequences)
        )

    assert lengths.tolist() == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


def test_contamination_matches_reference_on_sample_documents(
    spark, data_dir, given_rows
):
    items = collect_rows(queries.read_table(spark, data_dir, "benchmark"))
    expected = []
    for doc_id, _, n_words, n_hit, item_ids in reference_contamination(
        given_rows, items
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))

    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


@pytest.mark.parametrize(
    "limits, max_item_bytes",
    [(MatchLimits(), 1 << 20), (MatchLimits(7, 0.6), 1 << 20), (MatchLimits(8), 700)],
)
def test_matches_overlapping_items_of_varying_length(spark, limits, max_item_bytes):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 20)))) for n in range(40)]
    items += [(40, " ".join(rng.choices("ab", k=300))), (41, "a " * 40), (42, "z")]
    words = (rng.choices("aAbBcxz", [9] * 5 + [n % 2] * 2, k=10 * n) for n in range(60))
    rows = list(enumerate(map(", ".join, words)))

    result_df = run_contamination_check(
        make_documents_df(spark, rows), items, limits, max_item_bytes
    )
    assert_same_rows(result_df, reference_contamination(rows, items, limits))


def test_handles_edge_case_documents_and_items(odd_docs):
    items = [(1, None), (2, "?!"), (3, "two-WORDS"), (3, "two words"), (5, "straße")]
    items += [(None, generate_text(8, 30))]
    assert_same_rows(
        run_contamination_check(odd_docs, items * 2),
        reference_contamination(make_edge_case_rows(), items),
    )


def test_empty_items_or_documents_produce_no_matches(odd_docs, no_docs):
    assert_same_rows(
        run_contamination_check(odd_docs, []),
        reference_contamination(make_edge_case_rows(), []),
    )
    assert collect_rows(run_contamination_check(no_docs, [(1, "word")])) == []


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    texts = ["é is it. What, IS two? Not one.", "So what is two", "what is", None]
    rows = list(enumerate(texts, start=1))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = decontaminate(docs_df, make_items_df(spark, [(1, "what is two")]))

    assert clean_df.columns == docs_df.columns
    expected = [(1, "é is it. ? Not one."), (3, "what is"), (4, None)]
    assert_same_rows(
        clean_df.filter("n_words = 'mine'").select("doc_id", "text"), expected
    )
