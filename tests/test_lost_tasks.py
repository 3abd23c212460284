"""Test that results stay correct when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from carbon_strata.jobs.publish import publish_rows
from carbon_strata.operators.groups import rank_within
from carbon_strata.operators.messages import json_decode_rows
from carbon_strata.operators.profiles import filter_complete_profiles, profile_panel
from carbon_strata.operators.tiers import kmeans_cluster
from carbon_strata.schemas import PANEL
from carbon_strata.sources.csv_files import write_csv
from carbon_strata.sources.topics import FolderTopic
from tests.builders import SAMPLE_PANEL_ROWS, SAMPLE_PANEL_TIERS, panel
from tests.compare import assert_rows

ROWS = [tuple(fields.values()) for fields in SAMPLE_PANEL_ROWS]


@pytest.fixture
def flaky_panel(spark):
    """Return the sample panel, with each task failing on its first attempt after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return (
        panel(spark, SAMPLE_PANEL_ROWS)
        .repartition(3)
        .mapInArrow(fail_first_attempt, PANEL)
    )


def test_every_row_is_published_once(spark, flaky_panel, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_rows(flaky_panel, topic)
    assert_rows(json_decode_rows(topic.backlog(spark)).select(PANEL.names), ROWS)
    assert topic.backlog(spark).select("message_id").distinct().count() == len(ROWS)


def test_every_row_is_written_once(flaky_panel, tmp_path):
    assert_rows(write_csv(flaky_panel, str(tmp_path)).read(), ROWS)


def test_ranks_have_no_gaps_or_duplicates(flaky_panel):
    ranked_df = rank_within(flaky_panel, [], ["country", "year"])
    assert_rows(
        ranked_df.select("place"), [(rank,) for rank in range(1, len(ROWS) + 1)]
    )


def test_tiers_do_not_depend_on_executor_cache(spark, flaky_panel):
    tiers_df = kmeans_cluster(filter_complete_profiles(profile_panel(flaky_panel)))
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(tiers_df.select("country", "cluster"), SAMPLE_PANEL_TIERS)
