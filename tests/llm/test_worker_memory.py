"""Tests that Python workers receive size-bounded batches and release freed memory to the OS."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from carbon_strata.llm import tasks

BLOCK_BYTES = 32 << 10
NUM_BLOCKS = 4096


def resident_bytes() -> int:
    return (
        int(Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0])
        << 10
    )


@pytest.mark.parametrize(
    "allocate",
    [np.ones, lambda size: pa.repeat(pa.scalar(1.0), size)],
    ids=["numpy", "arrow"],
)
@pytest.mark.parametrize("unit", ["batch", "partition", "group"])
def test_freed_memory_is_released_after_each_unit_of_work(
    spark, monkeypatch, unit, allocate
):
    df = spark.range(1)
    batch = pa.record_batch({"text": ["word"]})
    retained_blocks, rss_peaks = [], []

    def allocate_blocks(_):
        blocks = [allocate(BLOCK_BYTES // 8) for _ in range(NUM_BLOCKS)]
        # Retain a few blocks, as a cache would, to fragment the heap so it cannot simply shrink.
        retained_blocks.extend(blocks[::-512])
        rss_peaks.append(resident_bytes())
        return {"id": [0]}

    # Run the worker functions in this process so their memory usage can be measured.
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: list(func(iter([batch])))
    )
    monkeypatch.setattr(
        type(df.groupBy()),
        "applyInArrow",
        lambda _, func, schema: func(pa.table(batch)),
    )
    {
        "batch": lambda: list(map(allocate_blocks, tasks.chunks([batch]))),
        "partition": lambda: tasks.map_partitions(
            df, lambda batches: map(allocate_blocks, batches), "id long"
        ),
        "group": lambda: tasks.map_groups(df, ["id"], allocate_blocks, "id long"),
    }[unit]()
    assert rss_peaks[0] - resident_bytes() > 0.75 * NUM_BLOCKS * BLOCK_BYTES


@pytest.mark.parametrize(("chosen", "bound"), [(None, 8 << 20), ("1m", 2 << 20)])
def test_workers_receive_long_texts_untruncated_in_bounded_batches(
    spark, chosen, bound
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000) AS text"
    )

    def measure_batch_sizes(batches):
        return (
            {"size": [sum(map(len, batch["text"].to_pylist()))]} for batch in batches
        )

    sizes = [
        size
        for (size,) in tasks.map_partitions(
            texts_df, measure_batch_sizes, "size long"
        ).collect()
    ]
    assert sum(sizes) == 200 * 100_000 and max(sizes) <= bound
