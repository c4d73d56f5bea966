"""Utilities for reading the message feed as a stream and publishing each micro-batch exactly once.

A correction may arrive years after its accident, so no job here sets a watermark and state is never
evicted. State therefore grows with the number of messages, and is stored off-heap in RocksDB.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wreckon.operators.columns import nan_to_null
from wreckon.runtime import create_local_df
from wreckon.schema import FEED_TYPES, to_ddl
from wreckon.sources.store import Commit, PendingCommit, ResultStore

# Caps the input size of each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 4 << 30

_CHECKPOINT_DIR = "_stream"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that reads up to ``batch_bytes`` per batch, but always at least one new file."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", "36500d"
    )


def read_feed_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream messages from the Parquet files at ``path``, converting NaN to null."""
    return nan_to_null(
        create_file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(FEED_TYPES))
        .parquet(path)
    )


def first_sightings(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys`` (all columns by default), no matter how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an
    aggregation combines them map-side first. A key is new if all its occurrences have the current
    batch's timestamp.
    """
    keys = list(keys or stream.columns)
    value_exprs = [
        F.any_value(name).alias(name) for name in stream.columns if name not in keys
    ]
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    aggregated_df = grouped.agg(
        *value_exprs, (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return aggregated_df.filter("_is_new").select(stream.columns)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``."""
    return first_sightings(messages, "message_id")


def load_or_fit_tables(
    store: ResultStore, fit: Callable[[PendingCommit], object]
) -> Commit:
    """Return the commit holding a stream's fitted tables, calling ``fit`` to write them on the first start.

    Reusing them keeps processing consistent across restarts, even if the history has since grown.
    """
    fitted_store = ResultStore(store.spark, f"{store.folder.path}/fitted")
    if not fitted_store.commits:
        with fitted_store.run() as commit:
            fit(commit)
    return fitted_store.latest


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, its main output ``table`` in a store, and a micro-batch writer.

    Each batch becomes a commit in the store, which also holds the stream's checkpoint. Starting the
    same job on the same store resumes it. If ``extends`` is set, the job may also start on a store
    in which a batch run has already published that table.
    """

    stream: DataFrame
    store: ResultStore
    table: str
    write: Callable[[PendingCommit, DataFrame], None]
    extends: bool = False

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.last_batch:
            # Already published before the query stopped. Replay the batch only to checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.run(batch_id) as commit:
            self.write(commit, batch_df)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available input and stop."""
        can_extend = (
            self.extends
            and self.table in self.store.tables()
            and self.store.last_batch < 0
        )
        if (
            self.store.commits
            and not can_extend
            and not self.store.folder.names(_CHECKPOINT_DIR)
        ):
            # Starting would replace another job's tables, or skip new batches as already published.
            raise ValueError(
                f"{self.store.folder.path} holds results, but no stream to resume."
            )
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._publish
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _query_start_lock, _use_state_store_defaults(self.stream.sparkSession):
            return writer.start(
                checkpointLocation=f"{self.store.folder.path}/{_CHECKPOINT_DIR}"
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        if not self.store.commits:
            # No input yet. Publish an initial commit so that readers find empty tables, not missing ones.
            with self.store.run() as commit:
                self.write(
                    commit, create_local_df(self.store.spark, [], self.stream.schema)
                )
        return self.store.read(self.table)


def create_append_job(stream: DataFrame, store: ResultStore, table: str) -> StreamJob:
    """Create a job that appends the rows of ``stream`` to a table."""
    return StreamJob(
        stream, store, table, lambda commit, batch_df: commit.append(table, batch_df)
    )
