"""Tests for streaming output tables with out-of-order micro-batches and recovery from a crash before commit."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from carbon_strata.operators.centres import current_model
from carbon_strata.plans import streams, streams_sql
from carbon_strata.plans.shared_sql import CURRENT_TIERS, MESSAGES, TOPIC_PROFILES
from carbon_strata.session import create_local_df
from carbon_strata.sources import datasets
from carbon_strata.sources.topics import FolderTopic
from carbon_strata.streaming import ingest, monitoring, running, scoring
from carbon_strata.streaming.buffer import BatchBuffer
from carbon_strata.streaming.sinks import StreamJob
from tests.brute_force import (
    FEATURES,
    assert_tiers_converged,
    scale_divisors,
    pairwise_distances,
    scaled,
)
from tests.builders import timestamp_at, message, assign_message_ids, row
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.odd_tables import write_log_file

JOBS = {
    "ingest": (ingest.start_ingest, streams_sql.STREAM_INGEST),
    "quarantine": (ingest.start_quarantine, streams_sql.STREAM_REJECTED_MESSAGES),
    "drop_replays": (ingest.start_drop_replays, streams_sql.STREAM_DROP_REPLAYS),
    "latest_values": (ingest.start_latest_values, streams_sql.STREAM_LATEST_VALUES),
    "profiles": (
        running.start_cumulative_profiles,
        streams_sql.STREAM_CUMULATIVE_PROFILES,
    ),
    "yearly_totals": (running.start_yearly_totals, streams_sql.STREAM_YEARLY_TOTALS),
    "traffic": (monitoring.start_traffic_windows, streams_sql.STREAM_TRAFFIC_WINDOWS),
    "sessions": (
        monitoring.start_producer_sessions,
        streams_sql.STREAM_PRODUCER_SESSIONS,
    ),
}


@pytest.fixture
def with_a_crash(
    spark, odd_dir, tmp_path: Path
) -> Callable[[Callable[[DataFrame, str], StreamJob]], DataFrame]:
    """Return a runner that processes two micro-batches, deletes the second commit, then restarts with a third."""

    def run(start_job: Callable[[DataFrame, str], StreamJob]) -> DataFrame:
        messages = pq.read_table(f"{odd_dir}/topic_messages.parquet").to_pylist()
        log_dir = tmp_path / "log"
        topic = FolderTopic(str(log_dir), {"maxFilesPerTrigger": "1"})
        write_log_file(log_dir, 0, messages[0::3])
        write_log_file(log_dir, 1, messages[1::3])
        start_job(topic.subscribe(spark), str(tmp_path / "job")).finish()
        for filename in ("1", ".1.crc"):
            (tmp_path / "job" / "checkpoint" / "commits" / filename).unlink()

        write_log_file(log_dir, 2, messages[2::3])
        resumed_job = start_job(topic.subscribe(spark), str(tmp_path / "job"))
        result_df = resumed_job.finish()
        assert [progress.batchId for progress in resumed_job.query.recentProgress] == [
            1,
            2,
        ]
        return result_df

    return run


@pytest.fixture(scope="module")
def stored_model(spark, odd_dir):
    return current_model(datasets.stored_clusters(spark, odd_dir))


@pytest.mark.parametrize("name", JOBS)
def test_stream_output_matches_batch_sql_after_recovery(with_a_crash, odd_dir, name):
    start_job, sql = JOBS[name]
    assert_matches_sql(with_a_crash(start_job).drop("payload"), odd_dir, sql)


def test_assigned_tiers_match_batch_sql_after_recovery(
    with_a_crash, odd_dir, stored_model
):
    result_df = with_a_crash(
        lambda messages_df, job_dir: scoring.start_assign_tiers(
            messages_df, stored_model, job_dir
        )
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_ASSIGN_TIERS)


def test_cumulative_clustering_covers_all_complete_profiles(with_a_crash, odd_dir):
    result_df = with_a_crash(running.start_cumulative_clustering)
    columns = ", ".join(result_df.drop("cluster").columns)
    assert_rows(
        result_df.drop("cluster"),
        fetch_sql_rows(
            odd_dir, f"WITH {TOPIC_PROFILES} SELECT {columns} FROM complete"
        ),
    )
    result_pdf = result_df.toPandas()
    assert_tiers_converged(scaled(result_pdf), result_pdf.cluster, result_pdf.avg_co2)


def expected_centres_per_batch(data_dir: str) -> list[tuple]:
    tiers_sql = f"""
        WITH {CURRENT_TIERS}
        FROM (SELECT cluster, {", ".join(FEATURES)} FROM current_tiers) WHERE COLUMNS(*) IS NOT NULL"""
    messages_sql = f"""
        WITH {MESSAGES}
        FROM (SELECT batch_id, co2, co2_per_capita, population FROM country_messages) WHERE isfinite(COLUMNS(*))"""
    tier_rows, message_rows = (
        np.array(fetch_sql_rows(data_dir, sql), float)
        for sql in (tiers_sql, messages_sql)
    )
    cluster_ids, weights = np.unique(tier_rows[:, 0], return_counts=True)
    centres = np.array(
        [
            tier_rows[tier_rows[:, 0] == cluster_id, 1:].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    scale = scale_divisors(tier_rows[:, 1:])
    expected = []
    for batch_id in np.unique(message_rows[:, 0]):
        points = message_rows[message_rows[:, 0] == batch_id, 1:]
        nearest = pairwise_distances(points / scale, centres / scale).argmin(axis=1)
        for i, cluster_id in enumerate(cluster_ids):
            assigned_points = points[nearest == i]
            centres[i] = (weights[i] * centres[i] + assigned_points.sum(axis=0)) / (
                weights[i] + len(assigned_points)
            )
            weights[i] += len(assigned_points)
            expected.append(
                (
                    int(batch_id),
                    int(cluster_id),
                    len(assigned_points),
                    int(weights[i]),
                    *centres[i],
                )
            )
    return expected


def test_incremental_centres_update_in_batch_order(spark, sample_dir):
    assert_rows(
        streams.stream_incremental_centres(spark, sample_dir),
        expected_centres_per_batch(sample_dir),
    )


def test_incremental_centres_apply_each_point_exactly_once(
    with_a_crash, odd_dir, stored_model
):
    result_df = with_a_crash(
        lambda messages_df, job_dir: scoring.start_incremental_centres(
            messages_df, stored_model, job_dir
        )
    )
    assert_rows(result_df, expected_centres_per_batch(odd_dir))


def test_incremental_centres_resume_with_saved_centres_and_original_scale(
    spark, odd_dir, stored_model, tmp_path
):
    messages = sorted(
        pq.read_table(f"{odd_dir}/topic_messages.parquet").to_pylist(),
        key=lambda m: m["arrived_at"],
    )
    midpoint = len(messages) // 2
    topic = FolderTopic(str(tmp_path / "log"))
    rescaled_model = replace(
        stored_model, scale=replace(stored_model.scale, factors=(1.0, 0.0, 0.0))
    )
    for file_index, (batch, model) in enumerate(
        [(messages[:midpoint], stored_model), (messages[midpoint:], rescaled_model)]
    ):
        write_log_file(tmp_path / "log", file_index, batch)
        result_df = scoring.start_incremental_centres(
            topic.subscribe(spark), model, str(tmp_path / "job")
        ).finish()
    assert_rows(result_df, expected_centres_per_batch(odd_dir))


def test_buffer_add_is_idempotent_after_complete_or_partial_write(spark, tmp_path):
    def make_batch_df(*batch_ids: int) -> DataFrame:
        return create_local_df(
            spark, [{"batch_id": batch_id} for batch_id in batch_ids], "batch_id bigint"
        )

    buffer = BatchBuffer(spark, str(tmp_path), make_batch_df().schema)
    assert buffer.add(make_batch_df(), 0) == buffer.add(make_batch_df(), 0) == []
    assert buffer.add(make_batch_df(7, -1, 7), 1) == [-1, 7]
    assert buffer.add(
        make_batch_df(7).where("raise_error('must not be computed') IS NULL"), 1
    ) == [-1, 7]

    buffer.add(make_batch_df(7), 10)
    latest_progress_path = max((tmp_path / "_progress").glob("*.full"))
    latest_progress_path.rename(latest_progress_path.with_name("_unfinished"))
    buffer = BatchBuffer(spark, str(tmp_path), make_batch_df().schema)
    assert buffer.pending == [-1, 7]
    assert buffer.add(make_batch_df(7, 8), 10) == [7, 8]
    assert_rows(buffer.read([7, 8]), [(7,), (7,), (7,), (8,)])


def test_buffer_applies_configured_retention_and_rejects_expired_batches(
    spark, tmp_path
):
    df = spark.range(5).toDF("batch_id")
    buffer = BatchBuffer(spark, str(tmp_path), df.schema, keep_batches=2)
    buffer.mark_handled(buffer.add(df, 0))
    assert_rows(buffer.read(range(5)), [(3,), (4,)])
    assert buffer.add(df.where("batch_id = 3"), 1) == buffer.pending == [3]
    with pytest.raises(ValueError, match="expired"):
        BatchBuffer(spark, str(tmp_path), df.schema).add(df.where("batch_id = 2"), 2)


@pytest.mark.parametrize("name", ["yearly_totals", "sessions", "latest_values"])
def test_single_message_micro_batch_writes_one_row_per_table(spark, tmp_path, name):
    initial_messages = [
        message(row(f"C{n % 50}", 1900 + n // 50), arrived=n, producer=f"P{n % 40}")
        for n in range(2000)
    ]
    write_log_file(tmp_path / "log", 0, assign_message_ids(initial_messages))
    write_log_file(
        tmp_path / "log",
        1,
        assign_message_ids([message(row("C0", 1900, co2=5.0), producer="P0")], 5000),
    )
    topic = FolderTopic(str(tmp_path / "log"), {"maxFilesPerTrigger": "1"})
    job = JOBS[name][0](topic.subscribe(spark), str(tmp_path / "job"))
    job.finish()
    assert job.query.lastProgress.stateOperators[0].numRowsUpdated == 1
    row_counts = [
        spark.read.parquet(str(version_dir)).count()
        for version_dir in tmp_path.glob("job/*/000000000001.*")
    ]
    assert row_counts and set(row_counts) == {1}


def test_late_message_merges_two_sessions_after_restart(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"))

    def run_session_job(file_index: int, arrival_times: list[float]) -> DataFrame:
        write_log_file(
            tmp_path / "log",
            file_index,
            assign_message_ids(
                (message(row(), time) for time in arrival_times), 10 * file_index
            ),
        )
        sessions_df = monitoring.start_producer_sessions(
            topic.subscribe(spark), str(tmp_path / "job")
        ).finish()
        return sessions_df.select("first_at", "last_at", "messages")

    assert_rows(
        run_session_job(0, [0, 10, 20.000001]),
        [
            (timestamp_at(0), timestamp_at(10), 2),
            (timestamp_at(20.000001), timestamp_at(20.000001), 1),
        ],
    )
    assert_rows(
        run_session_job(1, [15]), [(timestamp_at(0), timestamp_at(20.000001), 4)]
    )
