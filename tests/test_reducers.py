"""Property-based tests comparing per-task computations with reference implementations."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from latentrec.functions.arrays import rechunk
from latentrec.operators.blocks import Block
from latentrec.operators.descent import SgdReducer, SgdSettings, Trial
from latentrec.operators.exchange import Layout, unpack_messages
from latentrec.schema import USER

LENGTHS_STRATEGY = st.lists(st.integers(1, 140), min_size=1, max_size=5)
SETTINGS_STRATEGY = st.builds(
    SgdSettings,
    rank=st.integers(1, 20),
    passes=st.integers(1, 3),
    penalty=st.sampled_from([0, 0.1, 20, 25]),
    step_size=st.sampled_from([0.001, 0.05]),
)
TRIAL_STRATEGY = st.builds(
    Trial, SETTINGS_STRATEGY, st.sampled_from([None, 0, 1]), st.booleans()
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def make_random_block(lengths: list[int], rank: int) -> Block:
    rng = np.random.default_rng(lengths)
    n_ratings = sum(lengths)
    ratings = {
        "user_id": np.repeat(np.arange(len(lengths)), lengths),
        "movie_id": rng.integers(0, 30, n_ratings),
        "rating": rng.uniform(-1, 10, n_ratings),
        "fold": rng.integers(0, 2, n_ratings, np.int32),
        "partition": np.zeros(n_ratings, np.int32),
    }
    block = Block.from_row(Block.from_ratings(pa.table(ratings), USER, 0).to_row())
    x, y = (
        rng.uniform(-0.5, 1, (len(ids), rank)) for ids in (block.ids, block.other_ids)
    )
    return replace(block, vectors=x, other_vectors=y)


def reference_sgd(block: Block, x: np.ndarray, rows: range, trial: Trial) -> np.ndarray:
    rank = trial.settings.rank
    step_size = trial.settings.step_size
    penalty = trial.settings.penalty
    rows = [row for row in rows if block.folds[row] != trial.held_out_fold]
    iterates = [x := x[:rank] * bool(rows)]
    for _ in range(trial.settings.passes):
        for y, rating in zip(block.counterparts(rows)[:, :rank], block.ratings[rows]):
            x = x + step_size * ((rating - x @ y) * y - penalty * x)
        iterates.append(x)
    return np.concatenate(iterates if trial.every_pass else iterates[-1:])


@hypothesis_settings
@given(LENGTHS_STRATEGY, st.lists(TRIAL_STRATEGY, min_size=1, max_size=3))
def test_unsplit_histories_match_reference_sgd(lengths, trials):
    reducer = SgdReducer(trials)
    block = make_random_block(lengths, reducer.rank)
    expected = [
        np.concatenate(
            [reference_sgd(block, x, range(start, start + n), t) for t in trials]
        )
        for x, start, n in zip(block.vectors, block.starts, lengths)
    ]
    np.testing.assert_allclose(reducer.whole(block), expected, rtol=1e-10, atol=1e-12)


@hypothesis_settings
@given(LENGTHS_STRATEGY, TRIAL_STRATEGY)
def test_merged_partial_results_match_sgd_on_unsplit_history(lengths, trial):
    reducer = SgdReducer([trial])
    block = make_random_block(lengths, reducer.rank)
    merged = reducer.merge(reducer.summarise(block), np.array([len(lengths)]))
    expected = [reference_sgd(block, block.vectors[0], range(sum(lengths)), trial)]
    np.testing.assert_allclose(
        reducer.finish(merged, block.vectors[:1]), expected, 1e-10, 1e-12
    )


@hypothesis_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True), st.integers(3, 50))
def test_message_round_trip_preserves_ids_and_values(ids, n_shards):
    ids, values = np.array(ids, np.int64), np.arange(2.0 * len(ids)).reshape(-1, 2)
    messages = Layout(3, n_shards, 1).to_shards("a", ids, values)
    unpacked = dict(
        zip(*(array.tolist() for array in unpack_messages(messages, "a", 2)))
    )

    assert unpacked == dict(zip(ids.tolist(), values.tolist()))
    assert len(messages) <= n_shards and set(messages["partition"].to_pylist()) <= {
        0,
        1,
        2,
    }
    assert not len(unpack_messages(messages, "b", 2)[0])


def test_block_byte_size_is_independent_of_table_size_and_vector_width(spark):
    base_block_rows = Layout.for_count(spark, 1000).block_rows
    for n_ratings, row_weight in product([10**6, 10**11, 10**13], [1, 8]):
        assert (
            Layout.for_count(spark, n_ratings, row_weight).block_rows * row_weight
            == base_block_rows
        )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 7))
def test_rechunk_preserves_row_order(batches, n_rows):
    record_batches = (
        pa.record_batch({"n": pa.array(batch, pa.int8())}) for batch in batches
    )
    rows = [row for batch in batches for row in batch]
    expected = [rows[start : start + n_rows] for start in range(0, len(rows), n_rows)]
    assert [
        chunk["n"].to_pylist() for chunk in rechunk(record_batches, n_rows)
    ] == expected
