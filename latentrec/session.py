"""SparkSession setup, tuning configuration, and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Maximum number of ratings or vectors that a task holds in memory at once.
MAX_GROUP_ROWS = "spark.latentrec.maxGroupRows"
# Maximum bytes of vectors that a search broadcasts; larger tables are indexed and shuffled.
MAX_BROADCAST_BYTES = "spark.latentrec.maxBroadcastBytes"

_DEFAULTS = {MAX_GROUP_ROWS: 1 << 18, MAX_BROADCAST_BYTES: 32 << 20}


def build_session(app_name: str = "latentrec") -> SparkSession:
    """Build the CLI's SparkSession. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions the library requests for a shuffle."""
    return max(
        get_default_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether a join finds ``table`` below ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def run_in_parallel(
    spark: SparkSession, func: Callable, arguments: Iterable, max_workers: int = 4
) -> list:
    """Call ``func`` on each argument in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
