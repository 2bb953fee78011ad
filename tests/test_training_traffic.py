"""Check that training and scoring avoid unnecessary vector shuffles."""

import numpy as np
import pyarrow as pa

from latentrec.operators import scoring
from latentrec.operators.descent import SgdSettings
from latentrec.operators.exchange import Layout
from latentrec.operators.factors import explode_model
from latentrec.operators.sgd import fit_frozen
from latentrec.session import MAX_GROUP_ROWS
from latentrec.sources.catalog import Catalog
from tests import brute_force as naive
from tests.compare import assert_same_rows, collect_rows


def make_scattered_ratings(spark, n_ratings: int, n_movies: int):
    id_exprs = "id div 10 user_id", f"pmod(xxhash64(id), {n_movies}) movie_id"
    return spark.range(n_ratings).selectExpr(*id_exprs, "double(1 + id % 7 / 2) rating")


def count_vectors_sent(blocks, side) -> int:
    def count_block_vectors(block):
        payloads = block.shares(np.ones((len(block.ids), 1)))["vectors"].to_pylist()
        return pa.table({"n": [sum(map(len, payloads)) // 8]})

    return sum(
        n for (n,) in collect_rows(blocks.map(side, count_block_vectors, "n bigint"))
    )


def test_only_split_histories_are_shuffled_after_sgd(
    spark, odd_dir, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS: 100})
    labels, send = set(), Layout.send

    def spy_send(layout, messages):
        labels.update(label for (label,) in collect_rows(messages.select("label")))
        return send(layout, messages)

    monkeypatch.setattr(Layout, "send", spy_send)
    model = fit_frozen(Catalog(spark, odd_dir).ratings(), SgdSettings(passes=2))
    expected = naive.train_frozen_models(naive.read_ratings(odd_dir), 2)[-1]
    assert_same_rows(explode_model(model), naive.model_to_rows(expected))
    assert labels == {"user part", "item part"}
