"""Physical plan checks for performance at scale: column pruning, predicate pushdown and partial aggregation."""

import re

import pytest

from carbon_strata.jobs.extract import extract_panel, load_csv
from carbon_strata.plans import backlog, exploration, reporting, tiering, trends
from carbon_strata.session import default_settings
from carbon_strata.sources import datasets
from carbon_strata.sources.results import COUNTRIES, ResultHistory
from carbon_strata.sources.stores import FolderStore
from carbon_strata.streaming import ingest, monitoring
from tests.builders import history, stored


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that executes a query and returns its final physical plan."""

    def explain(query) -> str:
        result_df = query(spark, sample_dir)
        result_df.collect()
        result_df.explain()
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return explain


def test_country_profile_shuffles_once_and_pushes_down_year_filter(plan_of):
    plan = plan_of(tiering.country_profile)
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(year,1900)" in plan


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<year:int,gdp:double>" in plan_of(
        exploration.coverage_by_year
    )


def test_missing_ranking_uses_single_scan(plan_of):
    assert plan_of(exploration.missing_ranking).count("FileScan") == 1


@pytest.mark.parametrize(("job", "scans"), [(extract_panel, 1), (load_csv, 2)])
def test_quarantining_malformed_lines_adds_no_scan(
    spark, sample_dir, tmp_path, monkeypatch, job, scans
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    original_write = df_class.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        result = job(spark, f"{sample_dir}/raw_csv_lines.parquet", str(tmp_path))
    header_scan, *full_scans = re.findall("FileScan .*raw_csv_lines.*", "".join(plans))
    assert "EqualTo(line_no,1)" in header_scan and len(full_scans) == scans
    assert not spark.read.parquet(result.quarantine_path).isEmpty()


def test_payload_is_parsed_once(plan_of):
    assert plan_of(backlog.batch_split_bias).count("from_json") == 1


def test_country_yearly_trend_does_not_shuffle_by_year(spark, plan_of):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(trends.country_yearly_trend)
    assert (
        plan.count("Exchange hashpartitioning") == 2
        and "hashpartitioning(year" not in plan
    )


def test_duplicate_count_shuffles_full_rows_only_for_duplicate_hashes(plan_of):
    plan = plan_of(exploration.duplicate_row_count)
    assert plan.count("Exchange hashpartitioning") == 1 and re.search(
        "BroadcastHashJoin .* LeftSemi", plan
    )


def test_correlation_matrix_aggregates_once_before_exploding(plan_of):
    plan = plan_of(exploration.correlation_matrix)
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "Generate" not in plan.partition("Exchange")[2]
    )


def test_large_topic_is_read_without_repartitioning(spark, data_root, capsys):
    topic = datasets.topic(str(data_root / "sf0.1"))
    for messages_df in (topic.subscribe(spark), topic.backlog(spark)):
        messages_df.explain(extended=True)
        assert "Repartition" not in capsys.readouterr().out


@pytest.mark.parametrize(("bulk", "files"), [(False, 4), (True, 3)])
def test_batch_read_uses_single_partition_pruned_scan(
    spark, plan_of, tmp_path, bulk, files
):
    store = FolderStore(spark, str(tmp_path))
    store.append(
        COUNTRIES.stored,
        history(spark, [stored(batch_id=batch_id) for batch_id in (-1, 1, 255, 256)]),
        bulk,
    )
    assert len(store.read(COUNTRIES.stored).inputFiles()) == files
    assert [
        row.id
        for row in store.read(COUNTRIES.stored, [-1, 255]).orderBy("id").collect()
    ] == [1, 3]
    plan = plan_of(lambda *_: ResultHistory(store).read(COUNTRIES.stored, 1))
    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and re.search(r"PartitionFilters: \[[^]]*batch_", plan)
    )


def test_top_emitters_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(reporting.top_emitters_by_cluster)
    )


@pytest.mark.parametrize(
    ("start_job", "reduction"),
    [
        (monitoring.start_producer_sessions, "partial_min"),
        (ingest.start_drop_replays, "partial_min"),
    ],
)
def test_streams_preaggregate_hot_keys_before_shuffle(
    spark, sample_dir, tmp_path, capsys, start_job, reduction
):
    job = start_job(datasets.topic(sample_dir).subscribe(spark), str(tmp_path))
    job.finish()
    job.query.explain()
    assert reduction in capsys.readouterr().out.rpartition("Exchange")[2]
