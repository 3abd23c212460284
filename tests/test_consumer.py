"""Tests for the main streaming job: correct results, independent of triggers and restarts."""

import threading
import time

import numpy as np
import pandas as pd
import pytest

from carbon_strata.jobs.analysis import AnalysisSettings, JobStopped
from carbon_strata.operators.profiles import filter_complete_profiles, profile_panel
from carbon_strata.operators.tiers import choose_cluster_count, country_tiers
from carbon_strata.plans import backlog, extraction, steps, streams
from carbon_strata.plans.shared_sql import (
    BATCH_PROFILES,
    IS_COUNTRY,
    TOPIC_PROFILES,
    build_csv_ctes,
    build_profile_ctes,
)
from carbon_strata.sources.results import (
    COUNTRIES,
    STATISTICS,
    STATUS,
    BatchConflict,
    ResultHistory,
)
from carbon_strata.sources.stores import FolderStore
from carbon_strata.sources.topics import FolderTopic
from carbon_strata.streaming.consumer import start_consumer
from carbon_strata.streaming.recovery import FaultInjectingStore
from tests import brute_force
from tests.brute_force import assert_tiers_converged, scaled
from tests.builders import (
    FIRST_BATCH,
    SAMPLE_PANEL_ROWS,
    SAMPLE_PANEL_TIERS,
    message,
    assign_message_ids,
    panel,
    make_country_series,
)
from tests.compare import assert_rows, fetch_sql_rows
from tests.odd_tables import write_log_file

BATCH_COUNTS_SQL = f"""
WITH {BATCH_PROFILES}
SELECT batch_id, count(*), count(*) FILTER (country IS NOT NULL AND year IS NOT NULL), count(*) FILTER ({IS_COUNTRY}),
    (SELECT count(*) FROM eligible e WHERE e.batch_id = d.batch_id),
    (SELECT count(*) FROM complete c WHERE c.batch_id = d.batch_id)
FROM decoded d GROUP BY batch_id
"""

CLUSTERED_PROFILES_SQL = f"""
WITH {BATCH_PROFILES}
SELECT * FROM complete WHERE batch_id IN (
    SELECT batch_id FROM complete GROUP BY batch_id
    HAVING count(*) >= 3 AND count(DISTINCT (avg_co2, avg_co2_per_capita, avg_population)) >= 2
)
"""

THREE_BATCH_MESSAGES = assign_message_ids(
    message(fields, 15 * batch) for fields in SAMPLE_PANEL_ROWS for batch in range(3)
)
THREE_BATCH_TIERS = [
    (FIRST_BATCH + batch, *tier) for tier in SAMPLE_PANEL_TIERS for batch in range(3)
]


@pytest.fixture(scope="module")
def clustered(spark, data_dir) -> pd.DataFrame:
    return streams.stream_clustering(spark, data_dir).toPandas()


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "results"))


def read_tiers(store):
    return (
        ResultHistory(store)
        .read(COUNTRIES.stored)
        .select("batch_id", "country", "cluster")
    )


def test_each_batch_is_profiled_and_clustered_independently(data_dir, clustered):
    assert_rows(
        clustered.drop(columns="cluster").values.tolist(),
        fetch_sql_rows(data_dir, CLUSTERED_PROFILES_SQL),
    )
    for _, batch in clustered.groupby("batch_id"):
        assert_tiers_converged(scaled(batch), batch.cluster, batch.avg_co2)


def test_cluster_stats_and_batch_report_match_country_rows(spark, data_dir, clustered):
    expected_stats, scores = [], {}
    for batch_id, batch in clustered.groupby("batch_id"):
        scores[batch_id] = brute_force.silhouette(
            scaled(batch), batch.cluster.to_numpy()
        )
        for cluster, members in batch.groupby("cluster"):
            means = members[["avg_co2", "avg_co2_per_capita", "avg_gdp"]].mean()
            label = ["Low", "Mid", "High"][cluster]
            expected_stats.append(
                (
                    batch_id,
                    cluster,
                    label,
                    len(batch),
                    len(members),
                    *means,
                    scores[batch_id],
                )
            )
    assert_rows(streams.stream_cluster_stats(spark, data_dir), expected_stats)

    report = streams.batch_report(spark, data_dir).collect()
    assert_rows(
        [batch[:6] for batch in report], fetch_sql_rows(data_dir, BATCH_COUNTS_SQL)
    )
    for batch in report:
        is_saved = batch.batch_id in scores
        assert (batch.status == "saved", batch.clustered) == (
            is_saved,
            batch.complete if is_saved else 0,
        )
        assert (
            batch.silhouette_score == pytest.approx(scores.get(batch.batch_id))
            and batch.elapsed_seconds > 0
        )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, clustered):
    resumed_df = streams.stream_resume_after_stop(spark, data_dir)
    expected = clustered.assign(
        num_countries=clustered.groupby(["batch_id", "cluster"]).country.transform(
            "count"
        )
    )
    assert_rows(resumed_df, expected[resumed_df.columns].values.tolist())


def test_batches_split_across_triggers_and_restarts_are_complete(store, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"), {"maxFilesPerTrigger": "1"})
    write_log_file(tmp_path / "log", 0, THREE_BATCH_MESSAGES[:20])
    write_log_file(tmp_path / "log", 1, THREE_BATCH_MESSAGES[20:50])
    start_consumer(topic, store, str(tmp_path / "checkpoint")).finish()
    assert read_tiers(store).count() == 9

    write_log_file(tmp_path / "log", 2, THREE_BATCH_MESSAGES[50:])
    status_df = start_consumer(topic, store, str(tmp_path / "checkpoint")).finish()
    assert_rows(read_tiers(store), THREE_BATCH_TIERS)
    assert_rows(status_df.select("messages"), [(len(SAMPLE_PANEL_ROWS),)] * 3)


def test_interleaved_backlog_is_fitted_and_written_once_after_crash(store, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"), {"maxFilesPerTrigger": "1"})
    checkpoint = str(tmp_path / "checkpoint")
    for file_index in range(4):
        write_log_file(
            tmp_path / "log", file_index, THREE_BATCH_MESSAGES[file_index::4]
        )
    crashed_consumer = start_consumer(topic, store, checkpoint)
    crashed_consumer.query.awaitTermination()
    assert (
        len(crashed_consumer.query.recentProgress) == 4 and read_tiers(store).isEmpty()
    )

    assert start_consumer(topic, store, checkpoint).finish().count() == 3
    assert_rows(read_tiers(store), THREE_BATCH_TIERS)
    assert not (tmp_path / "results" / "_superseded").exists()


def test_second_topic_with_more_messages_cannot_overwrite_batch(store, tmp_path):
    def consume(topic_name: str, rows: list[dict]) -> None:
        write_log_file(tmp_path / topic_name, 0, assign_message_ids(map(message, rows)))
        start_consumer(
            FolderTopic(str(tmp_path / topic_name)),
            store,
            str(tmp_path / f"{topic_name}-checkpoint"),
        ).finish()

    consume("first", SAMPLE_PANEL_ROWS)
    with pytest.raises(BatchConflict, match="first"):
        consume("second", SAMPLE_PANEL_ROWS + make_country_series("New"))
    assert read_tiers(store).count() == 6


def test_silhouette_and_fit_both_ignore_constant_feature(spark, store, tmp_path):
    rows = []
    for i, co2 in enumerate([1.0, 2.0, 100.0, 110.0, 1000.0, 1100.0]):
        rows += make_country_series(
            f"C{i}", range(2010, 2015 + i), co2=co2, co2_per_capita=0.1
        )
    profiles_df = filter_complete_profiles(
        profile_panel(panel(spark, rows).coalesce(1))
    )
    assert profiles_df.select("avg_co2_per_capita").distinct().count() > 1
    write_log_file(tmp_path / "log", 0, assign_message_ids(map(message, rows)))
    status_df = start_consumer(
        FolderTopic(str(tmp_path / "log")), store, str(tmp_path / "checkpoint")
    ).finish()
    scores = [
        country_tiers(profiles_df).first().silhouette,
        status_df.first().silhouette_score,
    ]
    assert scores == pytest.approx([0.993071] * 2, abs=1e-6)
    assert choose_cluster_count(profiles_df, range(2, 5)).where("chosen").first().k == 3


def test_cluster_digest_summarizes_backlog_clusters(spark, data_dir):
    tiers_pdf = backlog.cluster_batch(spark, data_dir).toPandas()
    expected = []
    for cluster, members in tiers_pdf.groupby("cluster"):
        centroid = members[["avg_co2", "avg_co2_per_capita", "avg_population"]].mean()
        summary = (
            0,
            cluster,
            ["Low", "Mid", "High"][cluster],
            len(members),
            len(tiers_pdf),
            *centroid,
        )
        top_emitters = members.sort_values(
            ["avg_co2", "country", "iso_code"], ascending=[False, True, True]
        )[:5]
        top_rows = top_emitters[
            ["country", "iso_code", "avg_co2", "avg_co2_per_capita", "avg_gdp"]
        ].values.tolist()
        expected += [
            (*summary, rank, *emitter) for rank, emitter in enumerate(top_rows, 1)
        ]
    assert_rows(backlog.cluster_digest(spark, data_dir), expected)


def test_current_reports_include_history_and_new_rows_within_schema_limits(
    spark, data_dir, clustered
):
    co2_in_range = (
        clustered[["avg_co2", "avg_co2_per_capita", "avg_co2_recent"]].abs().max(axis=1)
        < 1e11
    )
    gdp_pop_in_range = clustered[["avg_gdp", "avg_population"]].abs().max(axis=1) < 1e16
    valid_pdf = clustered[
        co2_in_range
        & gdp_pop_in_range
        & (clustered.country.str.len() <= 100)
        & (clustered.iso_code.str.len() <= 10)
    ]
    stored_clusters = [
        cluster
        for (cluster,) in fetch_sql_rows(
            data_dir, "SELECT cluster FROM stored_clusters"
        )
    ]
    sizes = pd.Series([*stored_clusters, *valid_pdf.cluster]).value_counts()
    expected = [
        (tier, n + 1, size, sizes.sum())
        for tier, size in sizes.items()
        for n in range(min(size, 10))
    ]
    reports_df = streams.stream_current_reports(spark, data_dir)
    assert_rows(
        reports_df.select("cluster", "place", "country_count", "history_rows"),
        np.array(expected).tolist(),
    )


def test_restart_repairs_partial_write_without_reprocessing_completed_batches(
    store, tmp_path
):
    topic = FolderTopic(str(tmp_path / "log"))
    checkpoint = str(tmp_path / "checkpoint")
    write_log_file(tmp_path / "log", 0, THREE_BATCH_MESSAGES)

    def count_written_rows() -> list[int]:
        tables = (COUNTRIES.stored, STATISTICS.stored, STATUS)
        return [
            store.spark.read.parquet(f"{store.path}/{table.name}").count()
            for table in tables
        ]

    with pytest.raises(JobStopped):
        start_consumer(
            topic,
            FaultInjectingStore(store, finished_writes=1),
            checkpoint,
            batches_per_write=1,
        ).finish()
    assert count_written_rows() == [12, 3, 1]
    assert_rows(store.read(STATUS).select("batch_id"), [(FIRST_BATCH,)])

    start_consumer(topic, store, checkpoint).finish()
    assert_rows(read_tiers(store), THREE_BATCH_TIERS)
    assert_rows(
        ResultHistory(store).read(COUNTRIES.stored).select("data_points").distinct(),
        [(5,)],
    )
    assert count_written_rows() == [18, 9, 3]

    for restart_checkpoint in (checkpoint, str(tmp_path / "new-checkpoint")):
        start_consumer(topic, store, restart_checkpoint).finish()
        assert count_written_rows() == [18, 9, 3]


def test_live_consumer_processes_new_messages_until_stopped(store, tmp_path):
    write_log_file(tmp_path / "log", 0, THREE_BATCH_MESSAGES[:1])
    topic = FolderTopic(str(tmp_path / "log"))
    consumer = start_consumer(
        topic, store, str(tmp_path / "checkpoint"), interval="1 second"
    )
    try:
        consumer.query.processAllAvailable()
        assert read_tiers(store).isEmpty() and consumer.query.isActive
        write_log_file(tmp_path / "incoming", 1, THREE_BATCH_MESSAGES[1:])
        (tmp_path / "incoming" / "001.parquet").rename(tmp_path / "log" / "001.parquet")
        consumer.stop_when(
            lambda status_df: status_df.where("status = 'saved'").count() == 3
        )
        assert not consumer.query.isActive
    finally:
        consumer.query.stop()
    assert_rows(read_tiers(store), THREE_BATCH_TIERS)


def test_live_service_processes_entire_topic_before_stopping(spark, odd_dir):
    status_rows = streams.live_trigger_service(spark, odd_dir).collect()
    assert_rows(
        [batch[:6] for batch in status_rows], fetch_sql_rows(odd_dir, BATCH_COUNTS_SQL)
    )
    assert not spark.streams.active


def test_batch_interrupted_by_query_stop_is_not_skipped_as_failed(
    spark, store, tmp_path
):
    topic = FolderTopic(str(tmp_path / "log"), {"maxFilesPerTrigger": "1"})
    checkpoint = str(tmp_path / "checkpoint")
    write_log_file(
        tmp_path / "log", 0, assign_message_ids(map(message, SAMPLE_PANEL_ROWS))
    )
    write_log_file(tmp_path / "log", 1, assign_message_ids([message(None, 15)], 100))
    store_blocked = threading.Event()

    class SlowStore(FolderStore):
        def retire_batches(self, tables, batch_ids):
            store_blocked.set()
            spark.range(1).selectExpr(
                "reflect('java.lang.Thread', 'sleep', 60000L)"
            ).collect()

    settings = AnalysisSettings(skip_failed_batches=True)
    consumer = start_consumer(
        topic, SlowStore(spark, store.path), checkpoint, settings, interval="1 second"
    )
    assert store_blocked.wait(120)
    time.sleep(2)
    consumer.query.stop()
    assert consumer.read().isEmpty()
    assert_rows(
        start_consumer(topic, store, checkpoint).finish().select("status"),
        [("saved",), ("no_data",)],
    )


def test_single_batch_backlog_converges_and_stats_include_batch_metadata(
    spark, data_dir
):
    result_df = backlog.cluster_batch(spark, data_dir)
    assert_rows(
        result_df.drop("cluster"),
        fetch_sql_rows(data_dir, f"WITH {TOPIC_PROFILES} SELECT 0, * FROM complete"),
    )
    result_pdf = result_df.toPandas()
    assert_tiers_converged(scaled(result_pdf), result_pdf.cluster, result_pdf.avg_co2)

    stats_pdf = steps.stamp_batch(spark, data_dir).toPandas().sort_values("cluster")
    assert list(stats_pdf.batch_id) == [0] * 3 and list(
        stats_pdf.num_countries
    ) == list(np.bincount(result_pdf.cluster))
    expected_score = brute_force.silhouette(
        scaled(result_pdf), result_pdf.cluster.to_numpy()
    )
    np.testing.assert_allclose(
        stats_pdf.silhouette_score.astype(float), expected_score, atol=1e-6
    )


def test_csv_to_tiers_preserves_string_and_numeric_values(spark, data_dir):
    result_df = extraction.csv_to_tiers_end_to_end(spark, data_dir)
    expected_sql = f"""
        WITH {build_csv_ctes("raw_csv_lines")},
        extracted AS (FROM records WHERE {IS_COUNTRY} AND year BETWEEN 1900 AND 2022), {build_profile_ctes("extracted")}
        SELECT country, iso_code, avg_co2, avg_co2_per_capita, avg_population, data_points FROM complete"""
    assert_rows(
        result_df.drop("cluster", "label"), fetch_sql_rows(data_dir, expected_sql)
    )
    result_pdf = result_df.toPandas()
    assert_tiers_converged(scaled(result_pdf), result_pdf.cluster, result_pdf.avg_co2)
    assert spark.table("cluster_analysis").count() == 3
