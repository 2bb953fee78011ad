"""Suffix array (SA-IS) and longest common prefix (LCP) array construction in NumPy.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). The input
must end with a unique sentinel symbol, 0.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from latentrec.functions.arrays import run_starts
from latentrec.llm.buffers import concat_ranges

_COMPARISON_BATCH_SIZE = 1 << 22
_MIN_LOOKAHEAD = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.zeros_like(is_s_type)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    partial_sort = _induced_sort(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[partial_sort[is_lms[partial_sort]]]
    ranks = _rank_lms_substrings(symbols, lms_starts, order)
    if ranks.max() < len(ranks) - 1:
        order = suffix_array(ranks)
    return _induced_sort(symbols, is_s_type, lms_starts[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the following suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = np.append(symbols[run_ends] < symbols[run_ends + 1], True)
    return np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sort order."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    is_new_rank = np.ones(len(order), bool)
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    if len(same_length):
        positions = concat_ranges(starts[same_length], lengths[same_length])
        prev_positions = positions + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths[same_length]
        )
        mismatches = symbols[positions] != symbols[prev_positions]
        is_new_rank[same_length] = np.logical_or.reduceat(
            mismatches, run_starts(lengths[same_length])
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes in a forward pass, then S-type suffixes in a backward pass."""
    forward_order = _induce_pass(symbols, ~is_s_type, seeds)
    induce_mask = is_s_type.copy()
    induce_mask[-1] = False
    return _induce_pass(
        symbols.max() - symbols,
        induce_mask,
        forward_order[~induce_mask[forward_order]][::-1],
    )[::-1]


def _induce_pass(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Order the suffixes in ``induce_mask`` with the sorted ``seeds``, seeds last in each bucket.

    Scanning a suffix inserts its predecessor at the head of the predecessor's bucket. All entries
    before the next empty slot are final, so they are scanned in one vectorized step.
    """
    n_buckets = int(symbols.max()) + 1
    n_induced = np.bincount(symbols[induce_mask], minlength=n_buckets)
    bucket_heads = run_starts(
        n_induced + np.bincount(symbols[seeds], minlength=n_buckets)
    )
    n_slots = n_induced.sum() + len(seeds)
    slots = np.full(n_slots + 1, -1, np.int32)
    slots[np.arange(len(seeds)) + np.cumsum(n_induced)[symbols[seeds]]] = seeds

    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < n_slots:
        window = slots[cursor : cursor + lookahead]
        n_ready = (window < 0).argmax() or len(window)
        cursor = cursor + n_ready
        lookahead = max(4 * n_ready, lookahead // 2, _MIN_LOOKAHEAD)
        # The predecessor of suffix 0 wraps to index -1, the sentinel, which is never induced.
        induced = window[:n_ready] - 1
        induced = induced[induce_mask.take(induced)]
        if len(induced):
            buckets = symbols.take(induced)
            order = buckets.argsort(kind="stable")
            buckets = buckets.take(order)
            offsets = np.arange(len(order))
            target_slots = (
                np.maximum.accumulate(bucket_heads.take(buckets) - offsets) + offsets
            )
            slots[target_slots] = induced.take(order)
            np.add.at(bucket_heads, buckets, 1)
    return slots[:-1]


def permuted_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffixes``, in text order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    text position. Only the remaining (irreducible) positions are compared directly.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    positions = np.arange(len(suffixes), dtype=suffixes.dtype)
    active = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = positions.copy()
    padded = np.concatenate([symbols, np.zeros_like(symbols)])
    depth, step = 0, 4
    while len(active):
        step = max(
            1, min(2 * step, _COMPARISON_BATCH_SIZE // len(active), len(symbols))
        )
        windows = sliding_window_view(padded, step)
        mismatches = windows[active + depth] != windows[predecessors[active] + depth]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[active] = active + depth + first_mismatch
        active = active[(first_mismatch == 0) & ~mismatches[:, 0]]
        depth = depth + step
    return np.maximum.accumulate(match_ends) - positions
