"""Helpers for starting streaming queries, with append, upsert and overwrite table sinks.

A job stores its checkpoint and output table under one folder; restarting with the same folder resumes
the job. With an ``interval`` it runs until stopped; otherwise it processes the available data and exits.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from carbon_strata.session import default_settings, get_local_defaults
from carbon_strata.sources.tables import KeyedTable, ParquetTable

STREAM_DEFAULTS = {
    # These jobs accept arbitrarily late data, so state grows with the number of keys and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.2

# A query copies the session config on startup, so the temporary defaults are applied for one query at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query, a reader for its output table, and a callback to run when it is idle.

    No trigger runs without new data, so ``when_idle`` is called by the thread waiting on the job.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    when_idle: Callable[[], bool] = lambda: False

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table. Raises if the query failed."""
        for _ in self._changes():
            pass
        self.when_idle()
        return self.read()

    def stop_when(self, is_done: Callable[[DataFrame], bool]) -> DataFrame:
        """Evaluate ``is_done`` whenever the table may have changed, and stop the query once it returns True."""
        for _ in self._changes():
            if is_done(self.read()):
                self.query.stop()
        return self.read()

    def _changes(self) -> Iterator[None]:
        """Poll until the query terminates, yielding on new trigger progress or when the idle callback did work."""
        last_timestamp = None
        try:
            while not self.query.awaitTermination(_POLL_SECONDS):
                progress, status = self.query.lastProgress, self.query.status
                if progress is None:
                    continue
                did_idle_work = (
                    not (status["isTriggerActive"] or status["isDataAvailable"])
                    and self.when_idle()
                )
                if did_idle_work or progress.timestamp != last_timestamp:
                    last_timestamp = progress.timestamp
                    yield
        finally:
            self.query.stop()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with a durable checkpoint."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock, default_settings(
        spark, {**STREAM_DEFAULTS, **get_local_defaults(spark)}
    ):
        return configured_writer.option("checkpointLocation", checkpoint).start()


def append_to_table(df: DataFrame, folder: str, interval: str | None) -> StreamJob:
    """Append each row exactly once. The file sink's metadata log excludes files from failed attempts."""
    spark, path = df.sparkSession, f"{folder}/table"
    query = start(
        spark,
        df.writeStream.format("parquet").option("path", path),
        f"{folder}/checkpoint",
        interval,
    )
    return StreamJob(query, lambda: spark.read.schema(df.schema).parquet(path))


def append_updates(agg_df: DataFrame, folder: str, interval: str | None) -> StreamJob:
    """Append the rows that a streaming aggregation emits in update mode, once per micro-batch."""
    table = ParquetTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.append)
    return StreamJob(
        start(agg_df.sparkSession, writer, f"{folder}/checkpoint", interval), table.read
    )


def upsert_into_table(
    agg_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None
) -> StreamJob:
    """Upsert the aggregate rows that changed in each micro-batch. Replaying a micro-batch is idempotent."""
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(df)
    )
    return StreamJob(
        start(agg_df.sparkSession, writer, f"{folder}/checkpoint", interval), table.read
    )


def replace_table(
    agg_df: DataFrame,
    folder: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> StreamJob:
    """Overwrite the table each micro-batch with the transformed full aggregate, which must match ``schema``."""
    table = ParquetTable(agg_df.sparkSession, f"{folder}/table", schema)
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: table.replace(transform(df))
    )
    return StreamJob(
        start(agg_df.sparkSession, writer, f"{folder}/checkpoint", interval), table.read
    )
