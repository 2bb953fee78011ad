"""Detect and remove test set passages that have leaked into training documents.

A word-level suffix automaton is built from the test items and broadcast, and each document is
scanned within its partition. Documents are never shuffled, so frequent passages and duplicate
documents cannot cause skew.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.arrays import run_lengths, run_positions, run_starts
from latentrec.llm.buffers import (
    Spans,
    Texts,
    make_byte_mask,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from latentrec.llm.documents import (
    SPANS_TYPE,
    prevent_filter_pushdown,
    apply_in_chunks,
    settle,
    text_bytes,
    flatten_struct,
    temp_column_name,
)
from latentrec.llm.suffix_automaton import SuffixAutomaton

_IS_WORD_BYTE = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_WINDOW_CHUNK_WORDS = 128


@dataclass(frozen=True)
class MatchLimits:
    """Thresholds for counting a match as contamination.

    A match must span at least ``window_words`` words or at least ``item_coverage`` of its item.
    """

    window_words: int = 10
    item_coverage: float = 1.0

    def __post_init__(self):
        if self.window_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "a window needs a word, and coverage is above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_item_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, sorted ``item_ids``, ``hit_spans`` and ``clean_text`` columns.

    ``items`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. A word is a hit if it is part of a match that
    meets either threshold in ``limits``. Spans are byte offsets, and ``clean_text`` is the text
    with those spans removed.

    The automaton is built from about ``max_item_bytes`` of items at a time and uses roughly ten
    times that much memory. Larger item sets take several passes over the documents, which does not
    affect the result.

    Null texts have no words and stay null. All rows are preserved, including duplicates. Items with
    no words match nothing. Items with a null id still produce hits but are omitted from
    ``item_ids``, which is deduplicated.
    """
    result_col = temp_column_name("found")
    return flatten_struct(
        _with_contamination_matches(docs, items, limits, max_item_bytes, result_col),
        result_col,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_share: float = 0.5,
    max_item_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from each text.

    A document is dropped if more than ``max_hit_share`` of its words are hits.
    """
    result_col = temp_column_name("found")
    result = F.col(result_col)
    return (
        prevent_filter_pushdown(
            _with_contamination_matches(
                docs, items, limits, max_item_bytes, result_col
            ),
            result_col,
        )
        .filter(result["n_hit"] <= max_hit_share * result["n_words"])
        .withColumn("text", result["clean_text"])
        .drop(result_col)
    )


def _with_contamination_matches(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchLimits,
    max_item_bytes: int,
    result_col: str,
) -> DataFrame:
    items = items.select("item_id", text_bytes().alias("text"))
    n_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0]
    n_buckets = math.ceil((n_bytes or 1) / max_item_bytes)
    ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    spans = F.lit(None).cast(SPANS_TYPE)
    item_ids = F.lit(None).cast(ids_type)
    for bucket in range(n_buckets):
        if bucket:
            docs = docs.withColumn(
                result_col, F.col(result_col).dropFields("clean_text")
            )
            docs = settle(docs, "partly-scanned")
            spans = F.col(result_col)["hit_spans"]
            item_ids = F.col(result_col)["item_ids"]
        bucket_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_buckets) == bucket
        ).distinct()
        docs = docs.withColumn(
            result_col,
            _scan_for_matches(bucket_items, limits, spans, item_ids, ids_type),
        )
    clean_text = F.coalesce(F.col(result_col)["clean_text"].cast("string"), "text")
    return docs.withColumn(
        result_col, F.col(result_col).withField("clean_text", clean_text)
    )


def _scan_for_matches(
    items: DataFrame,
    limits: MatchLimits,
    spans: Column,
    item_ids: Column,
    ids_type: str,
) -> Column:
    """Scan for ``items`` and merge the matches with ``spans`` and ``item_ids`` from prior passes."""
    items_table = items.toArrow()
    index = _WindowIndex.of(items_table["text"].combine_chunks(), limits)
    # Broadcast plain arrays so that executors can unpickle them without this package.
    arrays = vars(index) | {"automaton": vars(index.automaton)}
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (arrays, items_table["item_id"].combine_chunks())
    )

    def scan(
        text_array: pa.Array, prev_spans: pa.ListArray, prev_ids: pa.ListArray
    ) -> pa.StructArray:
        arrays, ids = broadcast_index.value
        index = _WindowIndex(
            **arrays | {"automaton": SuffixAutomaton(**arrays["automaton"])}
        )
        texts = Texts.of(text_array)
        word_spans, words = _words(texts)
        last_words, windows = index.occurrences(words, word_spans.owners)
        first_words = last_words + 1 - index.lengths[windows]
        new_spans = Spans(
            word_spans.owners[last_words],
            word_spans.starts[first_words],
            word_spans.ends[last_words],
        )
        spans = (texts.spans_from_arrow(prev_spans) + new_spans).merged()
        hit_starts, hit_ends = np.searchsorted(
            word_spans.starts, [spans.starts, spans.ends]
        )
        n_hit = texts.count(np.repeat(spans.owners, hit_ends - hit_starts))
        doc_indices, item_indices = index.items_of(new_spans.owners, windows)
        return make_struct_array(
            n_words=texts.count(word_spans.owners),
            n_hit=n_hit,
            item_ids=_merge_into_lists(prev_ids, doc_indices, ids.take(item_indices)),
            hit_spans=texts.spans_to_arrow(spans),
            clean_text=pc.if_else(n_hit > 0, texts.without(spans).to_arrow(), None),
        )

    fields = (
        f"n_words: bigint, n_hit: bigint, item_ids: {ids_type}, hit_spans: {SPANS_TYPE}"
    )
    return apply_in_chunks(
        scan, f"struct<{fields}, clean_text: binary>", text_bytes(), spans, item_ids
    )


def _words(texts: Texts) -> tuple[Spans, pa.Array]:
    word_spans, words = texts.words(_IS_WORD_BYTE)
    return word_spans, pc.ascii_lower(words.to_arrow(pa.string()))


def _merge_into_lists(
    lists: pa.ListArray, row_indices: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Add each value to the list at its row index, then sort, deduplicate and drop nulls."""
    existing_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )
    values = pa.concat_arrays([lists.flatten(), values])
    pairs = pa.table(
        {"owner": np.r_[existing_indices, row_indices], "value": values}
    ).drop_null()
    pairs = pairs.sort_by([("owner", "ascending"), ("value", "ascending")])
    row_indices = pairs["owner"].to_numpy()
    values = pairs["value"].combine_chunks()
    unique_indices = run_starts(
        run_lengths(row_indices, values.dictionary_encode().indices.to_numpy())
    )
    return make_list_array(
        values.take(unique_indices),
        np.bincount(row_indices[unique_indices], minlength=len(lists)),
    )


@dataclass(frozen=True)
class _WindowIndex:
    """A suffix automaton over test items, annotated with windows (minimal qualifying matches).

    ``longest`` maps each state to the longest window that is a suffix of its substrings, and
    ``shorter`` maps each window to the longest window that is a proper suffix of it. Both use -1
    when there is none. Window ``w`` has ``lengths[w]`` words and occurs in
    ``items[item_offsets[w]:item_offsets[w + 1]]``.
    """

    vocabulary: pa.Array
    automaton: SuffixAutomaton
    longest: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, text_array: pa.Array, limits: MatchLimits) -> "_WindowIndex":
        texts = Texts.of(text_array)
        word_spans, words = _words(texts)
        words = words.dictionary_encode()
        n_words = texts.count(word_spans.owners)
        automaton = SuffixAutomaton.of(
            make_list_array(words.indices, n_words).to_pylist()
        )

        min_lengths = np.minimum(
            limits.window_words, np.ceil(limits.item_coverage * n_words)
        )
        min_lengths = min_lengths.astype(np.int64)[word_spans.owners]
        chunks = _split_overlapping_chunks(
            run_starts(n_words), n_words, limits.window_words
        )
        match_lengths, states = automaton.stream(words.indices.to_numpy(), *chunks)
        is_window_end = match_lengths >= min_lengths
        states = automaton.shortened(states[is_window_end], min_lengths[is_window_end])
        states, lengths, items = np.unique(
            [states, min_lengths[is_window_end], word_spans.owners[is_window_end]],
            axis=1,
        )
        item_offsets = lengths_to_offsets(run_lengths(states, lengths))
        states = states[item_offsets[:-1]]
        lengths = lengths[item_offsets[:-1]]

        window_by_state = np.full(len(automaton.links), -1)
        np.maximum.at(window_by_state, states, np.arange(len(states)))
        ancestors = np.where(
            window_by_state >= 0,
            np.arange(len(window_by_state)),
            automaton.links.clip(0),
        )
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        longest = window_by_state[ancestors]
        shares_state = np.diff(states, prepend=-1) == 0
        inherited = longest[automaton.links[states]]
        shorter = np.where(shares_state, np.arange(len(states)) - 1, inherited)
        window_arrays = map(np.int32, (longest, shorter, lengths, item_offsets, items))
        return cls(words.dictionary, automaton, *window_arrays)

    def occurrences(
        self, words: pa.Array, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and the window index of every window occurrence."""
        tokens = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        # The automaton resets to its root at out-of-vocabulary words and document boundaries.
        sizes = run_lengths(doc_indices, tokens >= 0)
        starts = run_starts(sizes)
        can_match = (tokens[starts] >= 0) & (sizes >= self.lengths.min(initial=1 << 30))
        chunks = _split_overlapping_chunks(
            starts[can_match], sizes[can_match], self.lengths.max(initial=1)
        )
        match_lengths, states = self.automaton.stream(tokens, *chunks)

        matches = [np.zeros((2, 0), np.int64)]
        last_words = np.flatnonzero(match_lengths)
        windows = self.longest[states[last_words]]
        while len(last_words := last_words[windows >= 0]):
            windows = windows[windows >= 0]
            matches.append(
                np.stack([last_words, windows])[
                    :, self.lengths[windows] <= match_lengths[last_words]
                ]
            )
            windows = self.shorter[windows]
        return tuple(np.hstack(matches))

    def items_of(
        self, doc_indices: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel index arrays pairing each document with the items containing its windows."""
        doc_indices, windows = np.unique([doc_indices, windows], axis=1)
        starts = self.item_offsets[windows]
        n_items = self.item_offsets[windows + 1] - starts
        return (
            np.repeat(doc_indices, n_items),
            self.items[concat_ranges(starts, n_items)],
        )


def _split_overlapping_chunks(
    starts: np.ndarray, sizes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs of words into short chunks that overlap so every window fits within one chunk."""
    n_chunks = -(-sizes // _WINDOW_CHUNK_WORDS)
    offsets = run_positions(n_chunks) * _WINDOW_CHUNK_WORDS
    lengths = np.minimum(
        np.repeat(sizes, n_chunks) - offsets, _WINDOW_CHUNK_WORDS + window_size - 1
    )
    return np.repeat(starts, n_chunks) + offsets, lengths
