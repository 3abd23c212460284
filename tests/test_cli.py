"""End-to-end tests that chain CLI commands in typical operator workflows."""

import pytest

from carbon_strata.cli import build_parser, run_command
from tests.builders import PANEL_HEADER, SAMPLE_PANEL_ROWS, SAMPLE_PANEL_TIERS
from tests.compare import assert_rows


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns captured stdout."""
    lines = [
        ",".join("" if cell is None else str(cell) for cell in row.values())
        for row in SAMPLE_PANEL_ROWS
    ]
    (tmp_path / "wide.csv").write_text("\n".join([PANEL_HEADER, *lines]))

    def run(*args: str) -> str:
        run_command(
            spark,
            build_parser().parse_args(
                [arg.replace("@", f"{tmp_path}/") for arg in args]
            ),
        )
        return capsys.readouterr().out

    return run


def test_stage_commands_run_in_sequence(spark, command, tmp_path):
    assert "output_rows" in command("extract", "@wide.csv", "@panel")
    command("publish", "@panel", "@topic", "@quarantine")
    assert "saved" in command("consume", "@topic", "@results", "@checkpoint")
    command(
        "--save",
        "@answer",
        "sql",
        "@results",
        "SELECT country, cluster FROM top_emitters_by_cluster",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), SAMPLE_PANEL_TIERS)

    assert "2012" in command("stream", "@topic", "@totals", "--table", "yearly-totals")
    assert "distance" in command("score-stream", "@topic", "@results", "@scored")
    command("publish-reports", "@results")
    assert (
        spark.read.parquet(f"{tmp_path}/results/top_emitters_by_cluster").count() == 6
    )
    two_tier_output = command(
        "cluster-backlog", "@topic", "@two", "--k", "2", "--features", "avg_gdp"
    )
    assert (
        two_tier_output.index("H2") < two_tier_output.index("H1")
        and "High" not in two_tier_output
    )
    assert "High" in command("cluster-backlog", "@topic", "@two", "--batch-id", "1")
    assert all(
        "1100.0000" in command("show-batch", "@two", batch_id) for batch_id in "01"
    )
    assert command("cluster-backlog", "@topic", "@two").count("High") == 2


def test_run_command_executes_all_stages_and_is_idempotent(spark, command, tmp_path):
    report = command("run", "@wide.csv", "@work", "@results")
    assert (
        "1050.00" in report
        and command("run", "@wide.csv", "@work", "@results") == report
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "work" / "topic"), recursiveFileLookup=True
        ).count()
        == 49
    )


def test_csv_can_be_audited_loaded_and_merged(command):
    assert "roll_up" in command("audit-lines", "@wide.csv", "@quarantine")
    assert "bigint" in command("load-csv", "@wide.csv", "@table")
    assert "inserted" in command(
        "merge-delivery", "@wide.csv", "@merged", "@quarantine"
    )


def test_trained_model_assigns_countries_to_clusters(spark, command, tmp_path):
    command("train", "@wide.csv", "@model")
    command("--save", "@placed", "score", "@wide.csv", "@model")
    assignments_df = spark.read.parquet(str(tmp_path / "placed")).select(
        "country", "cluster"
    )
    assert_rows(assignments_df, [*SAMPLE_PANEL_TIERS, ("NoGdp", 0), ("Old", 0)])


def test_query_command_runs_named_query_and_rejects_unknown_name(command, sample_dir):
    assert "country_count" in command("query", "cluster_analysis", sample_dir)
    with pytest.raises(SystemExit):
        command("query", "no_such_query", sample_dir)
