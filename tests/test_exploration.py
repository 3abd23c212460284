"""Test exploratory queries against pandas, and approximate aggregates against their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carbon_strata.operators import economy, entities, statistics, topic_audit
from carbon_strata.plans import exploration
from carbon_strata.plans.shared_sql import MESSAGES
from carbon_strata.schemas import MEASURES
from carbon_strata.sources import datasets
from tests.builders import panel, row
from tests.compare import assert_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def wide(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/emissions_wide.parquet")


def test_summary_stats_and_correlations_match_pandas(spark, sample_dir, wide):
    measures_pdf = wide[wide.year.between(1950, 2022)][list(MEASURES)].replace(
        [math.inf, -math.inf], math.nan
    )
    for column, *stats in exploration.describe_numeric(spark, sample_dir).collect():
        np.testing.assert_allclose(stats, measures_pdf[column].describe(), rtol=1e-9)
    correlations = measures_pdf.corr()
    for pair in exploration.correlation_matrix(spark, sample_dir).collect():
        assert pair.correlation == pytest.approx(
            correlations.loc[pair.column_a, pair.column_b], rel=1e-9
        )


def test_year_bins_and_duplicate_count_match_pandas(spark, sample_dir, wide):
    edges = np.arange(wide.year.min(), wide.year.max() + 10, 10)
    null_rates = (
        wide.population.isna().groupby(pd.cut(wide.year, edges), observed=False).mean()
    )
    expected = [
        (int(year_bin.left), None if math.isnan(rate) else 100 * rate)
        for year_bin, rate in null_rates.items()
    ]
    assert_rows(
        exploration.missing_by_year_bin(spark, sample_dir).select(
            "bin_low", "missing_pct"
        ),
        expected,
    )
    assert (
        exploration.duplicate_row_count(spark, sample_dir).first().duplicate_rows
        == wide.duplicated().sum()
    )


def test_duplicate_count_treats_nan_as_null_and_negative_zero_as_zero(spark):
    rows = [
        row(co2=None),
        row(co2=math.nan),
        row(co2=0.0),
        row(co2=-0.0),
        row(gdp=None),
        row(""),
        row(None),
    ]
    assert_rows(entities.duplicate_row_count(panel(spark, rows)), [(7, 5, 2)])


def test_approx_quartiles_are_column_values_within_rank_error(spark, data_dir):
    wide_pdf = pd.read_parquet(f"{data_dir}/emissions_wide.parquet")
    for (
        column,
        count,
        minimum,
        *quartiles,
        maximum,
    ) in exploration.approx_quartiles_wide(spark, data_dir).collect():
        values = np.sort(wide_pdf[column][np.isfinite(wide_pdf[column])])
        assert (count, minimum, maximum) == (
            (len(values), values[0], values[-1]) if len(values) else (0, None, None)
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles if count else []):
            assert (
                abs(np.flatnonzero(values == quartile) + 1 - probability * count).min()
                <= 0.001 * count + 1
            )


def test_approx_quartiles_stay_accurate_across_many_partitions(spark):
    values_df = spark.range(1, 1_000_001, numPartitions=64).select(
        F.col("id").cast("double").alias("x")
    )
    actual = statistics.approx_quartiles(values_df, ["x"]).first()
    assert [actual.p25, actual.p50, actual.p75] == pytest.approx(
        [250_000, 500_000, 750_000], abs=1000
    )


@pytest.mark.parametrize("batches_per_task", [2, 1024])
def test_approx_distinct_counts_are_within_five_percent(
    spark, data_dir, batches_per_task
):
    rows = fetch_sql_rows(
        data_dir,
        f"WITH {MESSAGES} SELECT batch_id, country, iso_code, year FROM country_messages",
    )
    backlog_df = datasets.topic(data_dir).backlog(spark)
    estimates = topic_audit.approx_distinct_countries(
        backlog_df, batches_per_task
    ).collect()
    assert sorted(batch.batch_id for batch in estimates) == sorted(
        {message[0] for message in rows}
    )
    for batch_id, message_count, *approx_counts in estimates:
        batch_keys = [message[1:3] for message in rows if message[0] == batch_id]
        cumulative_keys = {message[1:] for message in rows if message[0] <= batch_id}
        assert message_count == len(batch_keys)
        assert approx_counts == pytest.approx(
            [
                len(set(batch_keys)),
                len({key[:2] for key in cumulative_keys}),
                len(cumulative_keys),
            ],
            0.05,
            2,
        )


def test_constant_columns_have_no_correlation_or_slope(spark):
    rows = [row(f"C{n}", 2000, gdp=0.1, co2=n + 1.0) for n in range(50)]
    rows += [row(f"C{n}", 2001, gdp=n + 1.0, co2=0.1) for n in range(50)]
    regression_df = economy.gdp_co2_regression(panel(spark, rows))
    assert_rows(
        regression_df,
        [(2000, 50, None, None, None), (2001, 50, 0.0, math.log(0.1), None)],
    )
    correlation_df = statistics.correlation_matrix(
        panel(spark, rows[:50]), ["gdp", "co2"]
    ).drop("pair_count")
    assert_rows(
        correlation_df,
        [
            ("gdp", "gdp", None),
            ("gdp", "co2", None),
            ("co2", "gdp", None),
            ("co2", "co2", 1.0),
        ],
    )


def test_co2_model_recovers_synthetic_power_law_on_held_out_years(spark):
    def make_power_law_row(index: int, year: int, multiplier: float) -> dict:
        gdp = 1e9 * (index + 1)
        population = 1e6 * (index * 7 % 11 + 1)
        return row(
            f"C{index}",
            year,
            gdp=gdp,
            population=population,
            co2=multiplier * 1e-7 * gdp**0.8 * population**0.1,
        )

    rows = [
        make_power_law_row(index, year, multiplier)
        for index in range(12)
        for year, multiplier in [(2009, 1), (2010, 2)]
    ]
    scored_df = economy.co2_from_gdp_model(panel(spark, rows))
    assert_rows(
        scored_df.select("year", "ratio", "test_rmse"), [(2010, 2.0, math.log(2))] * 12
    )

    collinear_rows = [fields | {"population": fields["gdp"] / 1000} for fields in rows]
    assert economy.co2_from_gdp_model(panel(spark, collinear_rows)).isEmpty()
