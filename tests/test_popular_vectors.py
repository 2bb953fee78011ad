"""Check that jobs on two large factor tables broadcast the vectors of the most-rated movies."""

import re

import pytest

from latentrec.plans import monitoring, serving
from latentrec.session import MAX_BROADCAST_BYTES
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def plan_with_few_broadcast(spark, odd_dir, configure, capsys):
    """Check that a four-vector broadcast limit preserves a job's output and return its plan."""

    def verify_and_explain(job) -> str:
        expected = collect_rows(job(spark, odd_dir))
        configure(
            {MAX_BROADCAST_BYTES: 512, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
        result = job(spark, odd_dir)
        result.explain("formatted")
        assert_same_rows(result, expected)
        return capsys.readouterr().out

    return verify_and_explain


def test_training_loss_broadcasts_popular_vectors(plan_with_few_broadcast):
    plan = plan_with_few_broadcast(monitoring.training_loss)
    assert re.search(r"\) BroadcastExchange\nInput.*_popular#", plan)


def test_explain_top_pick_broadcasts_popular_vectors(plan_with_few_broadcast):
    plan = plan_with_few_broadcast(serving.explain_top_pick)
    assert re.search(r"\) BroadcastExchange\nInput.*_popular#", plan)
