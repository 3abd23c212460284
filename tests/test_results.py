"""Tests for batch analysis and result persistence, using folders and an embedded, in-memory SQL database."""

import logging
import math
import uuid
from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carbon_strata.jobs.analysis import (
    AnalysisSettings,
    BatchAnalysis,
    cluster_backlog,
    message_totals,
)
from carbon_strata.jobs.migration import (
    copy_history,
    migrate_history,
    migrated_countries,
)
from carbon_strata.jobs.publish import publish_rows
from carbon_strata.operators.conform import result_schema_conform
from carbon_strata.operators.history import (
    cluster_analysis,
    relabel_clusters,
    top_emitters_by_cluster,
)
from carbon_strata.operators.messages import with_batch_id
from carbon_strata.operators.silhouette import silhouette_score
from carbon_strata.plans.reporting_sql import MIGRATE_HISTORY
from carbon_strata.schemas import STORED_CLUSTERS
from carbon_strata.session import create_local_df
from carbon_strata.sources import datasets
from carbon_strata.sources.results import (
    COUNTRIES,
    DIGEST,
    STATISTICS,
    BatchConflict,
    ResultHistory,
)
from carbon_strata.sources.stores import FolderStore, JdbcStore, try_append
from carbon_strata.sources.topics import FolderTopic
from tests.builders import (
    FIRST_BATCH,
    EXCLUDED_COUNTRIES,
    SAMPLE_PANEL_ROWS,
    SAMPLE_PANEL_TIERS,
    TIERED_COUNTRIES,
    history,
    message,
    make_message_df,
    assign_message_ids,
    panel,
    make_country_series,
    stored,
)
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path / "results"))
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@dataclass
class FullDiskStore(FolderStore):
    """Folder store that raises OSError when appending the second batch's statistics."""

    def append(self, table, df):
        if (
            table == STATISTICS.stored
            and not df.where(F.col("batch_id") == FIRST_BATCH + 1).isEmpty()
        ):
            raise OSError("disk full")
        return super().append(table, df)


def analyse_batches(store, *batches, **settings) -> ResultHistory:
    """Analyse lists of payloads as consecutive batches."""
    message_batches = [
        assign_message_ids((message(payload, 15 * i) for payload in batch), 1000 * i)
        for i, batch in enumerate(batches)
    ]
    messages = [record for message_batch in message_batches for record in message_batch]
    totals_df = message_totals(with_batch_id(make_message_df(store.spark, messages)))
    BatchAnalysis(ResultHistory(store), "test", AnalysisSettings(**settings)).run(
        totals_df
    )
    return ResultHistory(store)


def collect_statuses(results: ResultHistory, *columns: str) -> list:
    return results.status().orderBy("batch_id").select(*columns).collect()


def test_backlog_is_clustered_stored_and_reported(spark, store, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_rows(panel(spark, SAMPLE_PANEL_ROWS), topic)
    with caplog.at_level(logging.INFO, "carbon_strata"):
        assert_rows(
            cluster_backlog(topic, store).select("country", "cluster"),
            SAMPLE_PANEL_TIERS,
        )
    assert (
        "High emitters: 2 countries, mean CO2 1050.00 Mt, led by ['H2', 'H1']"
        in caplog.text
    )

    ResultHistory(store).register_views()
    assert spark.table("co2_clusters").schema == STORED_CLUSTERS
    assert spark.table("co2_clusters").select("id").distinct().count() == 6
    assert spark.table("cluster_stats").drop("id", "processing_time").orderBy(
        "cluster"
    ).collect() == [
        (0, 0, 2, 1.5, 1, 1.5e9, Decimal("0.995929")),
        (0, 1, 2, 105, 5, 1.05e11, Decimal("0.995929")),
        (0, 2, 2, 1050, 10, 1.05e12, Decimal("0.995929")),
    ]
    assert [
        tier.country_count for tier in spark.table("cluster_analysis").collect()
    ] == [2, 2, 2]
    top_emitters_df = spark.sql(
        "SELECT country FROM top_emitters_by_cluster WHERE place = 1"
    )
    assert_rows(top_emitters_df, [("L2",), ("M2",), ("H2",)])


def test_skipped_batches_record_reason_and_store_no_results(store):
    two_country_rows = TIERED_COUNTRIES["L1"] + TIERED_COUNTRIES["L2"]
    identical_profile_rows = (
        make_country_series("A") + make_country_series("B") + make_country_series("C")
    )
    results = analyse_batches(
        store,
        [b"junk"],
        EXCLUDED_COUNTRIES["World"],
        two_country_rows,
        two_country_rows + EXCLUDED_COUNTRIES["NoGdp"],
        identical_profile_rows,
        [*SAMPLE_PANEL_ROWS, None],
    )
    count_columns = ["messages", "input_rows", "country_rows", "eligible", "complete"]
    assert collect_statuses(results, *count_columns, "status", "clustered") == [
        (1, 0, 0, 0, 0, "no_data", 0),
        (5, 5, 0, 0, 0, "no_country_rows", 0),
        (10, 10, 10, 2, 2, "too_few_eligible", 0),
        (15, 15, 15, 3, 2, "too_few_complete", 0),
        (15, 15, 15, 3, 3, "one_cluster", 0),
        (55, 54, 49, 8, 6, "saved", 6),
    ]
    for table in (COUNTRIES.stored, STATISTICS.stored):
        assert_rows(
            store.read(table).select("batch_id").distinct(), [(FIRST_BATCH + 5,)]
        )


def test_schema_violations_are_quarantined_intact_and_valid_rows_stored(store):
    invalid_rows = (
        make_country_series("n" * 101)
        + make_country_series("Code", iso_code="c" * 11)
        + make_country_series("Rich", gdp=1e17)
    )
    results = analyse_batches(store, SAMPLE_PANEL_ROWS + invalid_rows)
    assert_rows(
        results.read(COUNTRIES.stored).select("country", "cluster"), SAMPLE_PANEL_TIERS
    )
    assert_rows(
        results.read(COUNTRIES.quarantine).select(
            "country", "avg_gdp", "reject_reason"
        ),
        [
            ("n" * 101, 1e9, "name_too_long"),
            ("Code", 1e9, "code_too_long"),
            ("Rich", 1e17, "number_out_of_range"),
        ],
    )
    assert_rows(
        results.read(STATISTICS.quarantine).select("cluster", "num_countries"), [(0, 5)]
    )
    assert collect_statuses(
        results, "clustered", "country_rows_saved", "stats_rows_saved"
    ) == [(9, 6, 2)]


def test_reprocessing_overwrites_only_the_affected_batch(store):
    analyse_batches(
        store, SAMPLE_PANEL_ROWS + make_country_series("n" * 101), SAMPLE_PANEL_ROWS
    )
    results = analyse_batches(
        store,
        5 * (TIERED_COUNTRIES["L1"] + TIERED_COUNTRIES["M1"] + TIERED_COUNTRIES["H1"]),
        SAMPLE_PANEL_ROWS,
    )
    expected = [(FIRST_BATCH, 3), (FIRST_BATCH + 1, 6)]
    for table in (COUNTRIES.stored, DIGEST):
        assert_rows(store.read(table).groupBy("batch_id").count(), expected)
    assert (
        results.read(COUNTRIES.quarantine).isEmpty() and results.status().count() == 2
    )
    assert_rows(
        store.read_report("cluster_analysis").select("country_count"), [(3,)] * 3
    )


@pytest.mark.parametrize("store", ["folder"], indirect=True)
def test_conflicting_batch_raises_and_preserves_stored_rows(spark, store):
    analyse_batches(store, SAMPLE_PANEL_ROWS)
    store.append(
        COUNTRIES.stored, history(spark, [stored("Earlier", batch_id=FIRST_BATCH + 1)])
    )
    same_size_batch = [*SAMPLE_PANEL_ROWS[1:], *TIERED_COUNTRIES["H1"][:1]]
    for batches in (
        [same_size_batch],
        [SAMPLE_PANEL_ROWS[:15]],
        [SAMPLE_PANEL_ROWS, SAMPLE_PANEL_ROWS],
    ):
        with pytest.raises(BatchConflict):
            analyse_batches(store, *batches)
    assert_rows(
        store.read(COUNTRIES.stored).select("country", "cluster"),
        [*SAMPLE_PANEL_TIERS, ("Earlier", 0)],
    )


def test_reports_update_incrementally_without_rescanning_history(
    spark, store, monkeypatch
):
    store.append(
        COUNTRIES.stored,
        history(spark, [stored(co2=co2) for co2 in ["1.5"] * 9 + [None]]),
    )
    analysis = BatchAnalysis(ResultHistory(store), "test")
    original_read = store.read
    requested_batch_ids = []
    for batch_index in range(2):
        messages_df = make_message_df(
            spark, [message(payload, 15 * batch_index) for payload in SAMPLE_PANEL_ROWS]
        )
        analysis.run(message_totals(with_batch_id(messages_df)))
        for report in (cluster_analysis, top_emitters_by_cluster):
            assert_rows(
                store.read_report(report.__name__),
                report(original_read(COUNTRIES.stored)).collect(),
            )
        monkeypatch.setattr(
            store,
            "read",
            lambda table, ids=None: requested_batch_ids.append(ids)
            or original_read(table, ids),
        )
    assert requested_batch_ids and None not in requested_batch_ids


def test_history_migration_is_idempotent(spark, store, data_root):
    source_dir = str(data_root / "sf0.001")
    legacy_tables = datasets.stored_clusters(
        spark, source_dir
    ), datasets.stored_cluster_stats(spark, source_dir)
    for _ in range(2):
        migrate_history(*legacy_tables, store)
    assert_matches_sql(migrated_countries(store), source_dir, MIGRATE_HISTORY)


@pytest.mark.parametrize("store", ["database"], indirect=True)
def test_publish_reports_overwrites_existing_reports(spark, store):
    ResultHistory(store).publish_reports()
    results = analyse_batches(store, SAMPLE_PANEL_ROWS)
    for _ in range(2):
        results.publish_reports()
    assert_rows(
        spark.read.jdbc(store.url, "cluster_analysis").select("cluster"),
        [(0,), (1,), (2,)],
    )
    assert_rows(
        spark.read.jdbc(store.url, "top_emitters_by_cluster").select(
            "country", "cluster"
        ),
        SAMPLE_PANEL_TIERS,
    )


def test_failed_batch_is_recorded_and_stops_job(spark, tmp_path):
    store = FullDiskStore(spark, str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        analyse_batches(store, SAMPLE_PANEL_ROWS, SAMPLE_PANEL_ROWS, SAMPLE_PANEL_ROWS)
    assert collect_statuses(ResultHistory(store), "status", "error") == [
        ("saved", None),
        ("failed", "OSError: disk full"),
    ]


def test_failed_batch_can_be_skipped_and_retried_without_exposing_partial_writes(
    spark, tmp_path
):
    results = analyse_batches(
        FullDiskStore(spark, str(tmp_path)),
        *[SAMPLE_PANEL_ROWS] * 3,
        skip_failed_batches=True,
    )
    assert collect_statuses(results, "status") == [("saved",), ("failed",), ("saved",)]
    assert_rows(
        results.read(COUNTRIES.stored).groupBy("batch_id").count(),
        [(FIRST_BATCH, 6), (FIRST_BATCH + 2, 6)],
    )
    original_times = collect_statuses(results, "processing_time")
    retry_statuses = collect_statuses(
        analyse_batches(FolderStore(spark, str(tmp_path)), *[SAMPLE_PANEL_ROWS] * 3),
        "status",
        "processing_time",
    )
    assert [status for status, _ in retry_statuses] == ["saved"] * 3
    assert [(time,) in original_times for _, time in retry_statuses] == [
        True,
        False,
        True,
    ]


def test_appends_preserve_existing_rows_and_exact_values(spark, store, sample_dir):
    history_df = datasets.stored_clusters(spark, sample_dir)
    append_results = copy_history(history_df, store, COUNTRIES.stored, appends=3)
    assert all(result.succeeded and result.rows > 0 for result in append_results)
    assert sum(result.rows for result in append_results) == history_df.count()
    assert_rows(store.read(COUNTRIES.stored), history_df.collect())
    ResultHistory(store).register_views()
    assert_rows(spark.table("cluster_analysis"), cluster_analysis(history_df).collect())


def test_try_append_reports_failure_without_raising(spark, store):
    overflow_df = history(spark, [stored()]).withColumn("avg_co2", F.col("id") * 1e11)
    result = try_append(store, COUNTRIES.stored, overflow_df)
    assert not result.succeeded and result.rows is None
    assert store.read(COUNTRIES.stored).isEmpty()


def test_numbers_are_rounded_to_four_decimal_places_or_rejected(spark):
    cases = [
        (1.23455, Decimal("1.2346"), None),
        (-1.23455, Decimal("-1.2346"), None),
        (99_999_999_999.9999, Decimal("99999999999.9999"), None),
        (None, None, None),
        *[
            (value, None, "number_out_of_range")
            for value in (99_999_999_999.99997, -1e11, math.inf, math.nan)
        ],
    ]
    df = create_local_df(
        spark, [{"avg_co2": value} for value, _, _ in cases], "avg_co2 double"
    )
    assert result_schema_conform(df, STORED_CLUSTERS).collect() == [
        case[1:] for case in cases
    ]


def test_cluster_mean_avoids_double_rounding(spark):
    history_df = history(
        spark, [stored(co2="0.0049"), *[stored(co2="0.0050")] * 29_999]
    )
    assert cluster_analysis(history_df).first().avg_co2 == Decimal("0.00")


def test_relabelling_orders_by_exact_means_and_is_idempotent(spark):
    large_co2 = Decimal("90000000000")
    rows = [
        stored("A", 0, co2=large_co2 + Decimal("0.0001")),
        *[stored("A", 0, co2=large_co2)] * 999,
        stored("Z", 1, co2=large_co2),
    ]
    rows += [stored("A", 2, co2=None), stored("C", 3, co2="1"), stored("B", 4, co2="1")]
    relabelled_df = relabel_clusters(history(spark, rows))
    assert_rows(
        relabelled_df.select("old_cluster", "cluster").distinct(),
        [(4, 0), (3, 1), (1, 2), (0, 3), (2, 4)],
    )
    assert (
        relabel_clusters(relabelled_df.drop("old_cluster"))
        .where("cluster <> old_cluster")
        .isEmpty()
    )


def test_silhouette_is_zero_for_identical_points_in_different_clusters(spark):
    rows = (
        [stored(cluster=0, co2="0.1")] * 3
        + [stored(cluster=1, co2="0.1")] * 7
        + [stored(cluster=2, co2="5")]
    )
    assert_rows(silhouette_score(history(spark, rows)), [(11, 3, 0.0)])
