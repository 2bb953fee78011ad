"""Regularized SGD over each rating history, with the other side's vectors held fixed.

A rating ``r`` with other-side vector ``y`` updates a vector ``x`` as follows::

    x += step_size * ((r - x . y) * y - penalty * x)

Each step depends on the previous one, so a history cannot be randomly salted. However, a step is
an affine map of ``x``, and affine maps compose. Any run of steps therefore reduces to one small
matrix, so segments of a long history can be processed in parallel and all passes can share a
single scan of the ratings.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from latentrec.functions.arrays import (
    split_for_cpu_cache,
    run_positions,
    run_starts,
    run_sums,
)
from latentrec.functions.hashing import DEFAULT_SEED
from latentrec.operators.blocks import Block
from latentrec.operators.exchange import Shards
from latentrec.operators.histories import Histories, VectorSource
from latentrec.operators.reduction import reduce_histories

_MIN_RUN_LENGTH = 32
_MIN_MAP_STEPS = 12
# A single pass vectorized over this many histories is cheaper than building their affine maps.
_MIN_VECTORIZED_HISTORIES = 24


@dataclass(frozen=True)
class SgdSettings:
    """SGD hyperparameters: rank, passes per history, L2 penalty, step size and seed."""

    rank: int = 15
    passes: int = 31
    penalty: float = 0.1
    step_size: float = 0.01
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (
            self.rank >= 1
            and self.passes >= 1
            and self.penalty >= 0
            and self.step_size > 0
        ):
            raise ValueError(
                f"rank, passes and step_size must be positive and penalty not negative: {self}"
            )

    @property
    def shrink(self) -> float:
        """The weight decay factor applied to a vector at each step."""
        return 1.0 - self.step_size * self.penalty


@dataclass(frozen=True)
class Trial:
    """One of several models that are trained from a single shuffle of the ratings.

    Ratings whose ``fold`` column equals ``held_out_fold`` are skipped; an id with no remaining
    ratings gets a zero vector. ``every_pass`` yields the vector after each pass from ``first_pass``
    on, not just the last; pass 0 is the initial vector.
    """

    settings: SgdSettings
    held_out_fold: int | None = None
    every_pass: bool = False
    first_pass: int = 0

    @property
    def yielded_passes(self) -> range:
        last_pass = self.settings.passes
        return range(self.first_pass if self.every_pass else last_pass, last_pass + 1)

    @property
    def ranks(self) -> list[int]:
        """The length of each vector that the trial yields."""
        return [self.settings.rank] * len(self.yielded_passes)


def run_sgd(
    histories: Histories,
    settings: SgdSettings,
    own_source: VectorSource,
    other_source: VectorSource,
) -> Shards:
    """Run ``settings.passes`` SGD passes and return the resulting vector for each history."""
    return reduce_histories(
        histories, SgdReducer([Trial(settings)]), own_source, other_source
    )


class SgdReducer:
    """Reduces a history to the concatenated vectors of all trials.

    A summary holds each trial's step count and affine map ``[x, 1] -> [x', 1]``.
    """

    def __init__(self, trials: Sequence[Trial]):
        self.trials = list(trials)
        self.rank = max(trial.settings.rank for trial in trials)
        self.result_width = sum(sum(trial.ranks) for trial in trials)
        self.summary_width = sum(1 + (trial.settings.rank + 1) ** 2 for trial in trials)
        # Long enough that a run's matrix is smaller than the vectors that it replaces.
        self.run_length = max(_MIN_RUN_LENGTH, 2 * self.rank)

    def whole(self, block: Block) -> np.ndarray:
        results = np.empty((len(block.ids), self.result_width))
        max_length, step_fn = self.run_length, _run_vectorized_steps
        if all(trial.yielded_passes == range(1, 2) for trial in self.trials):
            max_length, step_fn = (
                np.sort(block.lengths)[:-_MIN_VECTORIZED_HISTORIES].max(
                    initial=max_length
                ),
                _run_single_pass,
            )
        is_short = block.lengths <= max_length
        results[is_short] = np.hstack(
            [
                step_fn(train_block, trial)
                for trial, train_block in self._seen_by_trials(block.take(is_short))
            ]
        )
        results[~is_short] = self.finish(
            self.summarise(block.take(~is_short)), block.vectors[~is_short]
        )
        return results

    def summarise(self, block: Block) -> np.ndarray:
        return _pack_summaries(
            (train_block.lengths, _history_affine_maps(train_block, trial.settings))
            for trial, train_block in self._seen_by_trials(block)
        )

    def merge(self, summaries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _pack_summaries(
            (run_sums(counts, lengths), _compose_affine_maps(maps, lengths))
            for _, counts, maps in self._unpack(summaries)
        )

    def finish(self, summaries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        results = []
        for trial, counts, maps in self._unpack(summaries):
            iterates = [vectors[:, : trial.settings.rank]]
            for _ in range(trial.settings.passes):
                iterates.append(
                    (iterates[-1][:, None] @ maps[:, :-1, :-1])[:, 0] + maps[:, -1, :-1]
                )
            output_vectors = np.hstack(iterates[trial.yielded_passes.start :])
            results.append(output_vectors * (counts > 0)[:, None])
        return np.hstack(results)

    def _seen_by_trials(self, block: Block) -> Iterator[tuple[Trial, Block]]:
        for trial in self.trials:
            fold = trial.held_out_fold
            yield trial, block if fold is None else block.only(block.folds != fold)

    def _unpack(
        self, summaries: np.ndarray
    ) -> Iterator[tuple[Trial, np.ndarray, np.ndarray]]:
        for trial in self.trials:
            size = trial.settings.rank + 1
            counts, maps, summaries = np.split(summaries, [1, 1 + size * size], axis=1)
            yield trial, counts[:, 0], maps.reshape(-1, size, size)


def affine_maps(
    y: np.ndarray, ratings: np.ndarray, lengths: np.ndarray, settings: SgdSettings
) -> np.ndarray:
    """Compute each run's map ``[x, 1] -> [x', 1]``, with one step per rating and row of ``y``."""
    rows = np.arange(len(y))
    starts = run_starts(lengths)
    block = Block(
        0, starts, starts, lengths, rows, rows, ratings, rows[:0], other_vectors=y
    )
    return _history_affine_maps(block, settings)


def _pack_summaries(
    counts_and_maps: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    return np.hstack(
        [
            np.column_stack([counts, maps.reshape(len(maps), maps.shape[1] ** 2)])
            for counts, maps in counts_and_maps
        ]
    )


def _run_vectorized_steps(block: Block, trial: Trial) -> np.ndarray:
    """Run SGD on many short histories, vectorizing each step across the histories."""
    settings = trial.settings
    rank = trial.settings.rank
    results = np.empty((len(block.ids), len(trial.ranks), rank))
    # Sort by descending length so that the active histories are always a prefix.
    for histories in split_for_cpu_cache(
        np.argsort(-block.lengths, kind="stable"), rank
    ):
        active_counts = len(histories) - np.cumsum(
            np.bincount(block.lengths[histories])
        )
        steps = []
        for position, count in enumerate(active_counts[:-1]):
            rows = block.starts[histories[:count]] + position
            steps.append(
                (block.counterparts(rows)[:, :rank].T.copy(), block.ratings[rows])
            )

        x = block.vectors[histories, :rank].T.copy()
        for n_passes in range(settings.passes):
            if n_passes in trial.yielded_passes:
                results[histories, n_passes - trial.first_pass] = x.T
            for y, ratings in steps:
                x_active = x[:, : len(ratings)]
                errors = ratings - np.einsum("kn,kn->n", x_active, y)
                x_active *= settings.shrink
                x_active += settings.step_size * errors * y
        results[histories, -1] = x.T
    results[block.lengths == 0] = 0
    return results.reshape(len(block.ids), sum(trial.ranks))


def _run_single_pass(block: Block, trial: Trial) -> np.ndarray:
    """Run one pass like :func:`_run_vectorized_steps`, fetching other-side vectors on demand."""
    settings = trial.settings
    rank = trial.settings.rank
    results = np.zeros((len(block.ids), rank))
    n_nonempty = np.count_nonzero(block.lengths)
    for histories in split_for_cpu_cache(
        np.argsort(-block.lengths, kind="stable")[:n_nonempty], 4 * rank
    ):
        active_counts = (
            len(histories) - np.cumsum(np.bincount(block.lengths[histories]))
        )[:-1]
        positions = np.repeat(np.arange(len(active_counts)), active_counts)
        rows = block.starts[histories].take(run_positions(active_counts)) + positions
        slots = block.other_slots.take(rows).astype(np.intp)
        ratings = block.ratings.take(rows)
        x = block.vectors[histories, :rank]
        for offset, count in zip(
            run_starts(active_counts).tolist(), active_counts.tolist()
        ):
            y = block.other_vectors.take(slots[offset : offset + count], axis=0)[
                :, :rank
            ]
            x_active = x[:count]
            errors = ratings[offset : offset + count] - np.vecdot(x_active, y)
            y *= (settings.step_size * errors)[:, None]
            x_active *= settings.shrink
            x_active += y
        results[histories] = x
    return results


def _history_affine_maps(block: Block, settings: SgdSettings) -> np.ndarray:
    """Compute the affine map of one pass over each history by composing the maps of short runs.

    The runs' matrices use more memory than their vectors, so each batch is composed immediately.
    """
    run_length = max(_MIN_MAP_STEPS, settings.rank)
    identity = np.eye(settings.rank + 1)
    n_runs = -(-block.lengths // run_length)
    run_to_history = np.repeat(np.arange(len(n_runs)), n_runs)
    offsets = run_positions(n_runs) * run_length
    starts = block.starts[run_to_history] + offsets
    lengths = np.minimum(run_length, block.lengths[run_to_history] - offsets)
    history_maps = np.tile(identity, (len(n_runs), 1, 1))
    for runs in split_for_cpu_cache(
        np.arange(len(run_to_history)), run_length * settings.rank
    ):
        rows = starts[runs, None] + np.minimum(
            np.arange(run_length), lengths[runs, None] - 1
        )
        y = block.counterparts(rows)[:, :, : settings.rank]
        maps = np.tile(identity, (len(runs), 1, 1))
        maps[:, :, :-1] = _run_affine_maps(
            y, block.ratings[rows], lengths[runs], settings
        )
        histories, n_maps = np.unique(run_to_history[runs], return_counts=True)
        history_maps[histories] = history_maps[histories] @ _compose_affine_maps(
            maps, n_maps
        )
    return history_maps


def _run_affine_maps(
    y: np.ndarray, ratings: np.ndarray, lengths: np.ndarray, settings: SgdSettings
) -> np.ndarray:
    """Compute the map ``[x, 1] -> x'`` of the first ``lengths`` steps of each run ``y[run, step]``.

    After any number of steps, the vector is its initial value plus one update along each ``y`` so
    far, with every term decayed by the later steps. A step's error can therefore be derived from
    the earlier errors and the Gram matrix of ``y``, without computing the vector. Each error is
    stored as its coefficients of ``[x, 1]``.
    """
    steps = np.arange(y.shape[1])
    decay = settings.shrink
    lag = np.arange(len(steps) + 1)[:, None] - 1 - steps
    update_weights = np.where(
        lag >= 0, settings.step_size * decay ** lag.clip(min=0), 0.0
    )

    # Put runs on the last axis so that each step is one long inner loop, not many short ones.
    weighted_gram = np.multiply(
        (y @ y.mT.copy()).T, update_weights[:-1, :, None], order="C"
    )
    errors = np.empty((len(steps), settings.rank + 1, len(y)))
    np.multiply(
        y.transpose(1, 2, 0), -(decay**steps)[:, None, None], out=errors[:, :-1]
    )
    errors[:, -1] = ratings.T
    for step in range(1, len(steps)):
        errors[step] -= np.einsum(
            "jn,jkn->kn", weighted_gram[step, :step], errors[:step]
        )
    errors *= update_weights[lengths].T.copy()[:, None]
    maps = errors.T.copy() @ y
    diag_indices = np.arange(settings.rank)
    maps[:, diag_indices, diag_indices] += (decay**lengths)[:, None]
    return maps


def _compose_affine_maps(maps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the ordered product of each run of matrices by pairwise tree reduction."""
    maps = maps.copy()
    positions = run_positions(lengths)
    ends = np.repeat(lengths, lengths)
    stride = 1
    while stride < lengths.max(initial=0):
        left_indices = np.flatnonzero(
            (positions % (2 * stride) == 0) & (positions + stride < ends)
        )
        maps[left_indices] = maps[left_indices] @ maps[left_indices + stride]
        stride *= 2
    return maps[run_starts(lengths)]
