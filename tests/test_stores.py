"""Tests for atomic table commits, idempotent reruns and scratch space cleanup."""

import random
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from latentrec.operators.descent import SgdSettings
from latentrec.plans import loading, serving
from latentrec.scratch import (
    RollingCheckpoints,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from latentrec.session import run_in_parallel
from latentrec.sources.filesystem import Folder
from tests.compare import assert_same_rows, collect_rows
from tests.made_up_tables import make_edge_case_tables, write_tables

KEY_VALUE_SCHEMA = "key int, value int"
FAST_SGD_SETTINGS = SgdSettings(passes=2)


def test_manifest_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a folder")
    folder.create_text("manifest", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("manifest", "second")
    assert folder.read_text("manifest") == "first"


@pytest.mark.parametrize(
    "job",
    [serving.recommendations_refresh],
)
def test_rerun_with_same_feed_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run = collect_rows(
        job(spark, odd_dir, settings=FAST_SGD_SETTINGS, output_dir=str(tmp_path))
    )
    assert_same_rows(
        job(spark, odd_dir, settings=FAST_SGD_SETTINGS, output_dir=str(tmp_path)),
        first_run,
    )


TABLES = make_edge_case_tables()
OTHER_FEED = {"rating_feed": TABLES["rating_feed"][80:100]}
OTHER_MODEL = {"item_factors": TABLES["item_factors"][5:]}


@pytest.mark.parametrize(
    "job, changed_tables, changed_options",
    [
        (serving.recommendations_refresh, OTHER_FEED, {}),
        (serving.recommendations_refresh, OTHER_MODEL | OTHER_FEED, {}),
        (serving.recommendations_refresh, OTHER_FEED, {"k": 3}),
        (loading.ratings_upsert, {"ratings": TABLES["ratings"][:100]}, {}),
    ],
)
def test_rerun_with_changed_input_matches_fresh_run(
    spark, odd_dir, tmp_path, job, changed_tables, changed_options
):
    changed_dir = write_tables(tmp_path, **TABLES | changed_tables)
    job(spark, odd_dir, output_dir=f"{tmp_path}/out")
    second_run = job(
        spark, changed_dir, output_dir=f"{tmp_path}/out", **changed_options
    )
    assert_same_rows(
        second_run, collect_rows(job(spark, changed_dir, **changed_options))
    )


def list_shared_folder(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).iterdir())


def make_mock_session(master: str, conf: dict) -> Mock:
    """Return a mock SparkSession, since a real session's checkpoint config is fixed at startup."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_folder_falls_back_to_warehouse_dir():
    session = make_mock_session(
        "yarn", {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///warehouse/scratch"
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    initial_paths = list_shared_folder(spark)
    with scratch_scope(spark):
        scoped_dfs = run_in_parallel(
            spark, lambda n: materialize(spark.range(n), "inside"), [1, 2]
        )
        assert [df.count() for df in scoped_dfs] == [1, 2]

    assert list_shared_folder(spark) == initial_paths
    assert unscoped_df.count() == 3


def test_rolling_checkpoints_retain_only_most_recent(spark):
    initial_paths = list_shared_folder(spark)
    checkpoints = RollingCheckpoints(2)
    states = [spark.range(1)]
    for _ in range(5):
        states.append(
            checkpoints.add(states[-1].repartition(2).selectExpr("id + 1 AS id"))
        )

    assert len(list_shared_folder(spark) - initial_paths) == 2
    assert [collect_rows(state) for state in states[-2:]] == [[(4,)], [(5,)]]
