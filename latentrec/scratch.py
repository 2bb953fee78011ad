"""Checkpointing and materialization of intermediate results so they survive executor loss.

Results are stored under the shared directory set by ``spark.checkpoint.dir``.
"""

import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latentrec.sources.filesystem import resolve_hadoop_path

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session without that setting gets one in its warehouse, which goes when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
        if not configured_dir:
            # Safe to delete: Spark just created this randomly named subdirectory of the given path.
            fs, checkpoint_dir = resolve_hadoop_path(spark, sc.getCheckpointDir())
            fs.deleteOnExit(checkpoint_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing :func:`scratch_scope`, if any."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once as a Parquet table, giving the planner accurate size statistics."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix), partition_by)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df``.

    Cheaper than :func:`materialize`, but the planner still has to estimate the size.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def release_shuffles(finished: DataFrame) -> None:
    """Eagerly remove the shuffle files of ``finished``.

    In long loops, waiting for garbage collection lets shuffle files fill the executors' disks.
    """
    finished.rdd.cleanShuffleDependencies()


class RollingCheckpoints:
    """Checkpoints each iteration's state, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, keep: int):
        self._keep, self._made = keep, deque()

    def add(self, df: DataFrame) -> DataFrame:
        checkpointed = checkpoint(df)
        release_shuffles(df)
        self._made.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        if len(self._made) > self._keep:
            fs, oldest_path = resolve_hadoop_path(df.sparkSession, self._made.popleft())
            fs.delete(oldest_path, True)
        return checkpointed


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized in this context to a temporary directory, deleted on exit.

    DataFrames that depend on those tables must be consumed inside the context. Job outputs are
    never written to this directory.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)
