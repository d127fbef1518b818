"""Helpers for reading streaming sources and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BatchHandler = Callable[[DataFrame, int], None]

BATCH_BYTES_PER_CORE = 256 * 1024**2
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream.

    A backlog is processed in micro-batches sized to the cluster, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source only accepts a single file if its path is a glob pattern.
    folder, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def run_stream(
    stream_df: DataFrame,
    output: str,
    handle_batch: BatchHandler,
    every: str | None = None,
) -> None:
    """Run a streaming query that calls `handle_batch` with each micro-batch's new or updated rows and its batch ID.

    Returns once all available data is processed, or runs indefinitely if `every` sets a trigger interval, e.g. '1 minute'.
    An interrupted batch is replayed with the same batch ID, so `handle_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.trigger(**trigger).foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    stream_df: DataFrame,
    key: str,
    output: str,
    handle_batch: BatchHandler,
    every: str | None = None,
) -> None:
    """Run a streaming query that deduplicates rows by `key`, both within and across micro-batches.

    The state store holds only the keys. Rows are first deduplicated map-side, so a heavily duplicated message
    does not skew the task that owns its key.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    def cache_and_handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Without caching, every action on the batch would go through the state store again.
        try:
            batch_df.persist().count()
            handle_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    run_stream(
        stream_df.mapInArrow(
            deduplicate_arrow_batches, stream_df.schema
        ).dropDuplicates([key]),
        output,
        cache_and_handle_batch,
        every,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session configures a state store provider, as unbounded state would outgrow the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
