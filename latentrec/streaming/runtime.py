"""Streaming file sources, table sinks, and query lifecycle management."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from latentrec.scratch import scratch_scope
from latentrec.sources.catalog import SCHEMAS
from latentrec.sources.rating_files import select_line_columns
from latentrec.sources.table_store import TableStore

FILES_PER_BATCH = 1000

_SCHEDULER_POOL_KEY = "spark.scheduler.pool"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Late events are always accepted (no watermark), so state is never evicted and must stay off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of the rating files in a landing directory, oldest file first."""
    return select_line_columns(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(input_dir)
    )


def stream_table(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream a catalog table from the Parquet files in a landing directory, oldest file first."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(SCHEMAS[name]).parquet(input_dir)


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key_cols`` without a watermark. Rows sharing a key must be identical.

    Streaming deduplication runs only after the shuffle, so each Arrow batch is deduplicated first
    to avoid shuffling large numbers of duplicates.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query, with a ``read`` callable that returns its current output.

    Checkpoints are stored in ``folder``, so a job rebuilt with the same directory resumes. The
    state partition count is fixed on the first run to ``state_partitions``, which defaults to
    ``spark.sql.shuffle.partitions``.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    state_partitions: int | None = None

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Start the query, polling for new files every ``interval`` until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger) -> StreamingQuery:
        """Start the query with temporary config and scheduler pool overrides, which it inherits."""
        context = self.spark.sparkContext
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        # Under fair scheduling, a dedicated pool keeps this query from queuing behind other streams.
        original_pool = context.getLocalProperty(_SCHEDULER_POOL_KEY)
        context.setLocalProperty(_SCHEDULER_POOL_KEY, original_pool or self.folder)
        try:
            with _override_conf(self.spark, settings):
                writer = self.writer.trigger(**trigger)
                return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        finally:
            context.setLocalProperty(_SCHEDULER_POOL_KEY, original_pool)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_table_sink_job(
    df: DataFrame,
    output_dir: str,
    key_cols: Sequence[str] = (),
    changes: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda batch_df, target_df: batch_df,
    schema: StructType | str | None = None,
    post_batch_hook: Callable[[DataFrame], None] | None = None,
) -> StreamingJob:
    """Build a job that writes each micro-batch to the table store at ``output_dir/table``.

    Rows are upserted by ``key_cols``, or appended if it is empty. ``changes`` can derive rows with
    a different ``schema`` from the batch and the current target table; for a stateful stream, it
    must read the batch exactly once. The batch id is committed with the rows, making replays
    idempotent. ``post_batch_hook`` is called with the table after every batch, including replays.
    """
    path, schema = f"{output_dir}/table", schema or df.schema
    # Stateful streams pin these settings, but each micro-batch is processed as a regular query.
    batch_settings = {
        name: df.sparkSession.conf.get(name)
        for name in (_SHUFFLE_PARTITIONS_KEY, _AQE_ENABLED_KEY)
    }

    def read_target(spark: SparkSession) -> DataFrame:
        version = TableStore(spark, path).latest()
        return (
            version.read("rows")
            if version
            else spark.createDataFrame([], schema).limit(0)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        store = TableStore(spark, path)
        version = store.latest()
        with _override_conf(spark, batch_settings), scratch_scope(spark):
            if version is None or version.notes["batch_no"] < batch_id:
                updates = changes(batch_df, read_target(spark))
                store.upsert(
                    {"rows": updates}, {"rows": key_cols}, {"batch_no": batch_id}
                )
            else:
                # Streaming state is committed only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            if post_batch_hook:
                post_batch_hook(read_target(spark))

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(
        df.sparkSession, output_dir, writer, lambda: read_target(df.sparkSession)
    )
