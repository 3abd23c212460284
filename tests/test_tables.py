"""Tests for versioned folders, folder-backed tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from carbon_strata.jobs.migration import (
    current_tier_table,
    load_by_batch,
    split_by_time_range,
)
from carbon_strata.plans.reporting_sql import CURRENT_TIER_UPSERT
from carbon_strata.schemas import PANEL
from carbon_strata.session import CHECKPOINT_SETTING, default_settings, get_shared_dir
from carbon_strata.sources import datasets
from carbon_strata.sources.folders import VersionedFolder, workspace
from carbon_strata.sources.results import COUNTRIES
from carbon_strata.sources.stores import FolderStore
from carbon_strata.sources.tables import KeyedTable
from tests.builders import history, panel, row, stored
from tests.compare import assert_matches_sql, assert_rows


def make_writer(text: str, then_fail: bool = False):
    def write(path: str) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "content").write_text(text)
        if then_fail:
            raise OSError("lost the executor")

    return write


def content(folder: VersionedFolder) -> list[str]:
    return [Path(path, "content").read_text() for path in folder.current_paths()]


def test_versioned_folder_exposes_latest_snapshot_and_subsequent_increments(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path / "new"))
    assert content(folder) == []
    folder.add(make_writer("a"))
    folder.replace(make_writer("b"))
    folder.add(make_writer("c"), version=7)
    folder.add(make_writer("repeat"), version=7)
    with pytest.raises(OSError):
        folder.replace(make_writer("half", then_fail=True))
    assert content(folder) == content(VersionedFolder(spark, folder.path)) == ["b", "c"]


def test_writer_deletes_only_its_own_stale_versions(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).replace(make_writer("earlier run"))
    folder = VersionedFolder(spark, str(tmp_path))
    for text in "abcd":
        folder.replace(make_writer(text))
    assert [path.read_text() for path in sorted(tmp_path.glob("*/content"))] == [
        "earlier run",
        "c",
        "d",
    ]


def test_upserts_replace_whole_rows_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PANEL, ["country"], max_increments=2)
    for increment in (
        [row("A"), row(None)],
        [row("B")],
        [row("A", co2=None)],
        [row(None, co2=2.0), row("C")],
    ):
        table.upsert(panel(spark, increment))
    assert_rows(
        table.read().select("country", "co2"),
        [("A", None), ("B", 1.0), ("C", 1.0), (None, 2.0)],
    )
    assert len(VersionedFolder(spark, str(tmp_path)).current_paths()) == 2


def test_current_tier_upserts_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    table = current_tier_table(spark, str(tmp_path))
    early_df, middle_df, _, late_df = split_by_time_range(
        datasets.stored_clusters(spark, odd_dir), 4
    )
    for increment_df in (late_df, early_df, middle_df, early_df):
        table.upsert(increment_df)
    assert_matches_sql(table.read(), odd_dir, CURRENT_TIER_UPSERT)


def test_load_by_batch_keeps_latest_write_and_is_idempotent(spark, tmp_path):
    history_df = history(
        spark,
        [
            stored("A"),
            stored("B"),
            stored("A", time=5),
            stored("A", time=5),
            stored("B", batch_id=1),
        ],
    )
    store = FolderStore(spark, str(tmp_path))
    for _ in range(2):
        load_by_batch(history_df, store)
        assert_rows(store.read(COUNTRIES.stored).select("id"), [(4,), (5,)])
        assert_rows(
            spark.read.parquet(str(tmp_path / "co2_clusters")).select("id"),
            [(4,), (5,)],
        )
    assert (
        len(list(tmp_path.glob("_superseded/*/co2_clusters/batch_range=0to255"))) == 1
    )


def test_bulk_overwrite_rewrites_only_affected_partitions_in_one_pass(spark, tmp_path):
    rewritten_ids = range(-300, 2_300)
    unchanged_ids = [2_300, 5_000]
    rows = [
        stored("A", batch_id=batch_id) for batch_id in (*rewritten_ids, *unchanged_ids)
    ]
    rows += [stored("B", batch_id=batch_id, time=5) for batch_id in rewritten_ids]
    store = FolderStore(spark, str(tmp_path))
    store.append(
        COUNTRIES.stored,
        history(spark, [stored("Own", batch_id=7), stored("Own", batch_id=9_000)]),
    )
    load_by_batch(history(spark, rows), store)

    expected = [
        *((batch_id, "B") for batch_id in rewritten_ids),
        (2_300, "A"),
        (5_000, "A"),
        (9_000, "Own"),
    ]
    assert_rows(store.read(COUNTRIES.stored).select("batch_id", "country"), expected)
    archived_ranges = [
        path.name.partition("=")[2]
        for path in tmp_path.glob("_superseded/*/co2_clusters/*")
    ]
    assert sorted(archived_ranges) == sorted(
        ["7to7", *(f"{start}to{start + 255}" for start in range(-512, 2_300, 256))]
    )
    assert len(list(tmp_path.glob("_superseded/*"))) == 1


def test_small_increments_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path
):
    base_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS value")
    table = KeyedTable(spark, str(tmp_path), base_df.schema, ["id"], max_increments=2)
    table.replace(base_df)
    for value in range(4):
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr(
                f"{value % 3}L AS id", f"{value}L AS value"
            )
        )
    assert_rows(table.read().where("value BETWEEN 0 AND 3"), [(0, 3), (1, 1), (2, 2)])
    assert table.read().count() == 50_000
    assert (
        len(list(tmp_path.glob("*.full"))) == 1
        and len(VersionedFolder(spark, str(tmp_path)).current_paths()) == 2
    )


def test_workspace_is_cleaned_up_on_error(spark):
    with pytest.raises(OSError), workspace(spark, "test") as path:
        workspace_dir = Path(path.removeprefix("file:"))
        make_writer("a", then_fail=True)(str(workspace_dir / "table"))
    assert not workspace_dir.exists() and workspace_dir.parent.exists()


def make_stub_session(master: str, settings: dict[str, str]):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_dir_has_no_local_fallback_on_cluster():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_stub_session("yarn", {}))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
