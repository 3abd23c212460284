"""Test group operators against window functions, NumPy and decimal arithmetic, and check their skew handling."""

import random
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import half_even_pct
from carbon_strata.operators.groups import (
    broadcast_if_small,
    rank_within,
    running_total,
    salted_join,
)
from carbon_strata.operators.movement import cluster_streaks
from carbon_strata.operators.quantiles import exact_quantiles
from carbon_strata.session import default_settings, create_local_df
from tests.builders import history, stored
from tests.compare import assert_rows

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield 3,000 rows, half with a null group key, with auto-broadcast and AQE partition coalescing disabled."""
    with default_settings(spark, LARGE_TABLE_CONF):
        group_key = F.when(F.col("id") % 2 == 1, F.col("id") % 400)
        yield spark.range(3000, numPartitions=40).select(
            "id", group_key.alias("group"), (F.hash("id") % 5).alias("value")
        )


@pytest.mark.parametrize("spread_by", [(), ("id",)])
def test_salted_join_matches_window_and_distributes_skewed_key(skewed, spread_by):
    sizes_df = skewed.groupBy("group").agg(F.count("*").alias("size"))
    joined_df = salted_join(
        skewed, sizes_df, ["group"], spread_by=spread_by, rows_per_slice=30
    )
    assert_rows(
        joined_df,
        skewed.withColumn(
            "size", F.count("*").over(Window.partitionBy("group"))
        ).collect(),
    )
    assert (
        max(
            partition["count"]
            for partition in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000 / 4
    )


@pytest.mark.parametrize(
    ("how", "rows"), [("left", 3000), ("left_semi", 1500), ("left_anti", 1500)]
)
def test_salted_join_does_not_drop_or_duplicate_rows(skewed, how, rows):
    hot_key_df = skewed.where("group IS NULL").select("group").distinct()
    assert (
        salted_join(skewed, hot_key_df, ["group"], how, rows_per_slice=5).count()
        == rows
    )


def test_broadcast_hint_applies_only_within_row_limit(skewed, capsys):
    for max_rows, expected in [(3000, True), (2999, False)]:
        skewed.join(broadcast_if_small(skewed, max_rows), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


def test_ranks_and_running_totals_match_window_functions(skewed):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("group")
    expected_ranks_df = skewed.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_rows(rank_within(skewed, ["group"], order_by), expected_ranks_df.collect())
    expected_totals_df = skewed.select(
        "*", F.sum("value").over(window.orderBy(*order_by))
    )
    assert_rows(
        running_total(skewed, ["group"], order_by, "value"),
        expected_totals_df.collect(),
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    samples = {
        "one": [4.0],
        "two": [-1.0, 1e300],
        "zeros": [0.0, -0.0, 5e-324, -5e-324, 0.0],
        "narrow": 1e9 + rng.random(500),
        "mostly_equal": np.where(rng.random(1000) < 0.6, 7.0, rng.normal(7, 1, 1000)),
        "wide": rng.normal(0, 1, 999) * 10.0 ** rng.integers(-200, 200, 999),
    }
    probabilities = {"low": 0.0, "p25": 0.25, "third": 1 / 3, "p50": 0.5, "high": 1.0}
    rows = [
        {"sample": name, "x": x}
        for name, values in samples.items()
        for x in [*values, None]
    ]
    with default_settings(spark, LARGE_TABLE_CONF):
        actual = exact_quantiles(
            create_local_df(spark, rows, "sample string, x double"),
            ["sample"],
            "x",
            probabilities,
        ).collect()
    assert len(actual) == len(samples)
    for name, *quantiles in actual:
        np.testing.assert_allclose(
            quantiles,
            np.quantile(samples[name], list(probabilities.values())),
            rtol=1e-13,
        )


@pytest.mark.parametrize("slice_seconds", [1, 7, 60, 100_000])
def test_cluster_streaks_are_independent_of_time_bucket_size(spark, slice_seconds):
    rng = random.Random(5)
    clusters = [
        cluster
        for _ in range(60)
        for cluster in [rng.randrange(3)] * rng.choice([1, 1, 2, 25])
    ]
    rows = [
        stored(cluster=cluster, batch_id=batch_id, time=batch_id // 2)
        for batch_id, cluster in enumerate(clusters)
    ]
    streaks = [(cluster, len(list(members))) for cluster, members in groupby(clusters)]
    expected = [
        (*streak, prev_cluster)
        for streak, prev_cluster in zip(
            streaks, [None, *[cluster for cluster, _ in streaks]]
        )
    ]
    assert_rows(
        cluster_streaks(history(spark, rows), slice_seconds).select(
            "cluster", "length", "before"
        ),
        expected,
    )


def test_percentages_round_half_to_even(spark):
    counts = [
        (1, 800),
        (3, 800),
        (1, 20_000),
        (3, 20_000),
        (1005, 100_000),
        (2, 3),
        (0, 5),
        (5, 5),
    ]
    df = create_local_df(
        spark,
        [{"part": part, "whole": whole} for part, whole in counts],
        "part long, whole long",
    )
    expected = [
        (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for part, whole in counts
    ]
    assert [
        pct
        for (pct,) in df.select(half_even_pct(F.col("part"), F.col("whole"))).collect()
    ] == expected
