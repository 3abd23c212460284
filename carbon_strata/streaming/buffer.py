"""Buffer streaming rows into 15-second batches, independent of trigger boundaries."""

import json
import threading
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbon_strata.functions.periods import BATCH_SECONDS
from carbon_strata.sources.folders import (
    CreatedPathRegistry,
    VersionedFolder,
    list_entry_names,
    read_bytes,
    write_bytes,
)
from carbon_strata.sources.tables import read_parquet
from carbon_strata.streaming.sinks import StreamJob, start

# Process a backlog in chunks of this many batches to limit the number of models held at once.
BATCHES_PER_WRITE = 16


class BatchBuffer:
    """Buffer rows by ``batch_id`` and persist the list of ``pending`` batches, which have unprocessed changes.

    A buffer is tied to one checkpoint because it detects retries by trigger id.
    With ``keep_batches``, rows buffered by this run are deleted once a batch that many ids later is
    processed. Rows arriving for an expired batch raise an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep_batches: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keep_batches = keep_batches
        self._log = VersionedFolder(spark, f"{path}/_progress")
        self._own = CreatedPathRegistry(spark)
        saved_states = [
            json.loads(read_bytes(spark, f"{version_path}/state.json"))
            for version_path in self._log.current_paths()
        ]
        self._state = (
            saved_states[0]
            if saved_states
            else {"trigger": -1, "touched": [], "pending": [], "expired": None}
        )

    @property
    def pending(self) -> list[int]:
        """Sorted ids of the batches that have received rows since they were last processed."""
        return self._state["pending"]

    def add(self, df: DataFrame, trigger_id: int) -> list[int]:
        """Buffer a trigger's rows and return their distinct batch ids in ascending order.

        Retrying a trigger that was already buffered does not recompute its rows.
        """
        if trigger_id != self._state["trigger"]:
            observation = Observation()
            attempt_id = f"{trigger_id}_{time.time_ns()}"
            observed_df = df.observe(
                observation, F.collect_set("batch_id").alias("batches")
            )
            output_df = observed_df.withColumns(
                {"batch": F.col("batch_id"), "attempt": F.lit(attempt_id)}
            )
            output_df.write.mode("append").partitionBy("batch", "attempt").parquet(
                self.path
            )
            updated_ids = sorted(observation.get["batches"])
            max_expired_id = self._state["expired"]
            if (
                updated_ids
                and max_expired_id is not None
                and updated_ids[0] <= max_expired_id
            ):
                raise ValueError(
                    f"rows came for batch {updated_ids[0]}, but those up to batch {max_expired_id} have expired"
                )
            if self.keep_batches is not None:
                self._own.paths.update(
                    f"{self.path}/batch={batch_id}/attempt={attempt_id}"
                    for batch_id in updated_ids
                )
            self._save(
                trigger=trigger_id,
                touched=updated_ids,
                pending=sorted({*self.pending, *updated_ids}),
            )
        return self._state["touched"]

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the buffered rows of the given batches, using only the latest attempt of each trigger."""
        paths = []
        for batch_id in batch_ids:
            folder = f"{self.path}/batch={batch_id}"
            latest_attempts = {
                name.partition("_")[0]: name
                for name in list_entry_names(self.spark, folder)
            }
            paths += [f"{folder}/{name}" for name in latest_attempts.values()]
        return read_parquet(self.spark, paths, self.schema).select(*self.schema.names)

    def mark_handled(self, batch_ids: Sequence[int]) -> None:
        """Remove batches from the pending list and apply ``keep_batches`` retention, if set."""
        pending = sorted(set(self.pending) - set(batch_ids))
        if self.keep_batches is None:
            self._save(pending=pending)
            return
        max_expired_id = min(
            [
                max(batch_ids) - self.keep_batches,
                *(oldest_id - 1 for oldest_id in pending[:1]),
            ]
        )
        if self._state["expired"] is not None:
            max_expired_id = max(max_expired_id, self._state["expired"])
        self._save(pending=pending, expired=max_expired_id)
        for path in [
            path
            for path in self._own.paths
            if int(path.split("/")[-2].removeprefix("batch=")) <= max_expired_id
        ]:
            self._own.remove(path)

    def _save(self, **changes) -> None:
        state = {**self._state, **changes}
        self._log.replace(
            lambda folder: write_bytes(
                self.spark, f"{folder}/state.json", json.dumps(state).encode()
            )
        )
        self._state = state


def start_buffered_stream(
    stream_df: DataFrame,
    buffer: BatchBuffer,
    process_batches: Callable[[list[int]], None],
    read_output: Callable[[], DataFrame],
    checkpoint: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Transform and buffer each trigger's rows, then pass each batch to ``process_batches`` once it is complete.

    Without an ``interval``, batches are complete after the last trigger. Otherwise, a batch is complete when
    its window has closed and a trigger has added no rows to it. Only late rows make it pending again.
    ``process_batches`` must be idempotent, because it is rerun if the job fails just after calling it.
    """
    lock = threading.Lock()

    def process_complete_batches(active_ids: Sequence[int] = ()) -> bool:
        open_ids = (
            {*active_ids, int(time.time()) // BATCH_SECONDS} if interval else set()
        )
        with lock:
            if complete_ids := [
                batch_id for batch_id in buffer.pending if batch_id not in open_ids
            ]:
                process_batches(complete_ids)
                buffer.mark_handled(complete_ids)
        return bool(complete_ids)

    def on_trigger(micro_batch_df: DataFrame, trigger_id: int) -> None:
        with lock:
            updated_ids = buffer.add(transform(micro_batch_df), trigger_id)
        if interval:
            process_complete_batches(active_ids=updated_ids)

    query = start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(on_trigger),
        checkpoint,
        interval,
    )
    return StreamJob(query, read_output, process_complete_batches)


def chunk_batch_ids(batch_ids: Sequence[int], size: int) -> Iterator[Sequence[int]]:
    """Split the batch ids into consecutive chunks of at most ``size``."""
    return (
        batch_ids[offset : offset + size] for offset in range(0, len(batch_ids), size)
    )
