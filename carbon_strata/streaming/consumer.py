"""The main streaming job: cluster the countries in each 15-second batch and append the results to the history."""

from functools import partial

from carbon_strata.functions.periods import BATCH_SECONDS
from carbon_strata.jobs.analysis import (
    DEFAULT_ANALYSIS,
    AnalysisSettings,
    BatchAnalysis,
    message_totals,
)
from carbon_strata.operators.messages import with_batch_id
from carbon_strata.sources.results import ResultHistory
from carbon_strata.sources.stores import Store
from carbon_strata.sources.topics import Topic
from carbon_strata.streaming.buffer import (
    BATCHES_PER_WRITE,
    BatchBuffer,
    chunk_batch_ids,
    start_buffered_stream,
)
from carbon_strata.streaming.sinks import StreamJob

LIVE_INTERVAL = f"{BATCH_SECONDS} seconds"


def start_consumer(
    topic: Topic,
    store: Store,
    checkpoint: str,
    settings: AnalysisSettings = DEFAULT_ANALYSIS,
    interval: str | None = None,
    batches_per_write: int = BATCHES_PER_WRITE,
    keep_batches: int | None = None,
) -> StreamJob:
    """Consume a topic from the beginning or resume from the checkpoint. The job's output is the batch status table.

    Messages are assigned to batches by arrival time, regardless of which trigger reads them. Results are
    therefore the same in live runs, after an outage and on replay, and batch ids are never reused.
    Triggers only buffer partial aggregates; each batch is fitted and stored once, when complete, and the
    store's reports are then refreshed. Late messages cause a batch's result to be replaced. A batch already
    processed with the same messages is skipped, even under another checkpoint. ``keep_batches`` limits the
    allowed lateness and therefore the buffer size. Wait for the job with ``finish`` or ``stop_when``.
    """
    history = ResultHistory(store)
    analysis = BatchAnalysis(history, topic.address(store.spark), settings)
    messages = with_batch_id(topic.subscribe(store.spark)).select(
        "batch_id", "message_id", "payload"
    )
    compute_totals = partial(message_totals, rules=settings.rules)
    buffer = BatchBuffer(
        store.spark,
        f"{checkpoint}/batch_totals",
        compute_totals(messages).schema,
        keep_batches,
    )

    def analyse_batches(complete_ids: list[int]) -> None:
        for batch_ids in chunk_batch_ids(complete_ids, batches_per_write):
            analysis.run(buffer.read(batch_ids))

    return start_buffered_stream(
        messages,
        buffer,
        analyse_batches,
        history.status,
        checkpoint,
        interval,
        compute_totals,
    )
