"""Block-wise model evaluation that avoids joining factor vectors to every rating.

Results contain ``model_no``, ``fold``, ``n_scored`` and ``squared_error``. The metrics cover
non-zero predictions only and are pre-aggregated per block. Ratings must have a ``fold`` column.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.arrays import split_for_cpu_cache
from latentrec.functions.hashing import seeded_matrix, seeded_vector
from latentrec.operators.blocks import Block
from latentrec.operators.descent import SgdReducer, Trial
from latentrec.operators.exchange import Layout, Shards
from latentrec.operators.histories import Histories, VectorSource
from latentrec.operators.reduction import reduce_histories
from latentrec.schema import ITEM, SIDES, USER
from latentrec.scratch import materialize, release_shuffles, scratch_scope
from latentrec.session import run_in_parallel

_ERROR_SCHEMA = "model_no int, fold int, n_scored bigint, squared_error double"
# Blocks are sized for vectors of about this length; longer ones count as several rows.
_PLAIN_VECTOR_LENGTH = 64


def evaluate_trials(
    ratings: DataFrame, trials: Sequence[Trial], seed: int
) -> DataFrame:
    """Train all trials with one shuffle per side and evaluate every resulting model.

    The combined vectors of many models are large, so user vectors are trained in the block that
    uses them. Only item vectors and those of users whose history spans a block boundary are
    shuffled. Models are evaluated in small batches, and each batch's shuffle files are released
    before the next batch starts.
    """
    spark = ratings.sparkSession
    reducer = SgdReducer(trials)
    initial_vectors = VectorSource(seed=seed)
    n_ratings = ratings.count()
    row_weight = -(-reducer.result_width // _PLAIN_VECTOR_LENGTH)
    by_user = Histories(ratings, USER, Layout.for_count(spark, n_ratings)).store()
    by_item = Histories(ratings, ITEM, Layout.for_count(spark, n_ratings, row_weight))
    batches = [SgdReducer(batch) for batch in _batch_trials(trials)]

    def train(histories: Histories) -> DataFrame:
        side = histories.side
        end_offsets = accumulate(batch.result_width for batch in batches)
        trained = reduce_histories(
            histories, reducer, initial_vectors, initial_vectors, only_cut=side == USER
        ).table()
        slices = (
            F.slice("factors", end - batch.result_width + 1, batch.result_width).alias(
                f"batch_{n}"
            )
            for n, (batch, end) in enumerate(zip(batches, end_offsets))
        )
        seeded = seeded_vector(side, reducer.rank, seed).alias("start")
        return materialize(
            trained.select(side.id, "n_ratings", seeded, *slices), side.name
        )

    results, model_offset = [], 0
    with scratch_scope(spark), by_user.cached():
        tables = run_in_parallel(spark, train, [by_user, by_item])
        for n, batch in enumerate(batches):
            factors = F.concat(F.slice("start", 1, batch.rank), f"batch_{n}").alias(
                "factors"
            )
            vectors = (
                t.select(side.id, "n_ratings", factors)
                for side, t in zip(SIDES, tables)
            )
            batch_metrics = (
                _evaluate_batch(by_user, batch, *vectors, seed)
                .groupBy((F.col("model_no") + model_offset).alias("model_no"), "fold")
                .agg(
                    *(F.sum(name).alias(name) for name in ("n_scored", "squared_error"))
                )
            )
            results.append(batch_metrics.toArrow())
            release_shuffles(batch_metrics)
            model_offset += sum(len(trial.ranks) for trial in batch.trials)
    return spark.createDataFrame(pa.concat_tables(results), _ERROR_SCHEMA)


def _batch_trials(trials: Sequence[Trial]) -> Iterator[list[Trial]]:
    """Split trials into batches that fit in a block, preserving the models and their order."""
    batch = []
    for trial in trials:
        passes = trial.yielded_passes
        step = max(2, _PLAIN_VECTOR_LENGTH // trial.settings.rank)
        for first_pass in passes[::step]:
            settings = replace(
                trial.settings, passes=min(first_pass + step, passes.stop) - 1
            )
            subtrial = replace(trial, settings=settings, first_pass=first_pass)
            combined = SgdReducer([*batch, subtrial])
            if batch and combined.rank + combined.result_width > _PLAIN_VECTOR_LENGTH:
                yield batch
                batch = []
            batch.append(subtrial)
    yield batch


def _evaluate_batch(
    by_user: Histories,
    reducer: SgdReducer,
    boundary_users: DataFrame,
    items: DataFrame,
    seed: int,
) -> DataFrame:
    """Compute per-block errors for one batch of trials.

    In both tables, ``factors`` holds the initial vector followed by the trained vectors.
    """
    rank, ranks = reducer.rank, [
        rank for trial in reducer.trials for rank in trial.ranks
    ]

    def train_and_evaluate(block: Block) -> pa.Table:
        untrained = replace(
            block,
            vectors=seeded_matrix(block.ids, USER, rank, seed),
            other_vectors=block.other_vectors[:, :rank].copy(),
        )
        block.vectors[block.is_whole, rank:] = reducer.whole(
            untrained.take(block.is_whole)
        )
        return _sum_errors(block, ranks)

    layout = by_user.layout
    width = rank + reducer.result_width
    user_vectors = VectorSource(
        Shards.of(boundary_users, USER, layout, width), or_zeros=True
    )
    item_vectors = VectorSource(Shards.of(items, ITEM, layout, width))
    return by_user.map_blocks(
        train_and_evaluate, _ERROR_SCHEMA, user_vectors, item_vectors, width
    )


def _sum_errors(block: Block, ranks: Sequence[int]) -> pa.Table:
    """Count non-zero predictions and sum their squared errors per model and fold.

    Each vector in the block ends with the concatenated model vectors, whose lengths are ``ranks``.
    """
    folds = np.unique(block.folds)
    end_offsets = np.cumsum(ranks)
    entity_indices = np.repeat(np.arange(len(block.ids)), block.lengths)
    n_scored, squared_error = np.zeros((2, len(folds), len(ranks)))
    for rows in split_for_cpu_cache(np.arange(len(entity_indices)), end_offsets[-1]):
        products = block.counterparts(rows) * block.vectors.take(
            entity_indices[rows], axis=0
        )
        predictions = np.add.reduceat(
            products[:, -end_offsets[-1] :], end_offsets - ranks, axis=1
        )
        in_fold = (block.folds[rows] == folds[:, None]).astype(float)
        errors = np.where(predictions != 0, block.ratings[rows, None] - predictions, 0)
        n_scored += in_fold @ (predictions != 0)
        squared_error += in_fold @ errors**2
    return pa.table(
        {
            "model_no": np.tile(np.arange(len(ranks), dtype=np.int32), len(folds)),
            "fold": np.repeat(folds, len(ranks)),
            "n_scored": n_scored.ravel().astype(np.int64),
            "squared_error": squared_error.ravel(),
        }
    )
