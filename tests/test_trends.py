"""Tests for the trend and economy reports using small series with hand-calculated results."""

import math

import pytest

from carbon_strata.operators import economy, entities, trends
from tests.builders import panel, row
from tests.compare import assert_rows


def test_decline_spell_ends_at_gap_or_flat_year_and_recovery_can_span_gaps(spark):
    co2 = {
        2000: 5.0,
        2001: 4.0,
        2002: 3.0,
        2003: 3.0,
        2004: 2.0,
        2005: math.nan,
        2006: 1.0,
        2009: 5.0,
        2010: 4.5,
    }
    spells_df = trends.country_decline_spells(
        panel(spark, [row(year=year, co2=value) for year, value in co2.items()])
    )
    assert_rows(
        spells_df.drop("country", "iso_code"),
        [
            (2001, 2002, 5.0, 3.0, 2009),
            (2004, 2004, 3.0, 2.0, 2009),
            (2010, 2010, 5.0, 4.5, None),
        ],
    )


def test_interpolates_gaps_only_between_observed_years(spark):
    gdp = {1999: None, 2000: 0.0, 2001: math.inf, 2003: 9.0, 2004: None}
    filled_df = trends.interpolate_gaps(
        panel(spark, [row(year=year, gdp=value) for year, value in gdp.items()]), "gdp"
    )
    assert_rows(
        filled_df.drop("country", "iso_code"),
        [
            (2000, 0.0, False, 0),
            (2001, 3.0, True, 2),
            (2002, 6.0, True, 2),
            (2003, 9.0, False, 0),
        ],
    )


def test_top_polluters_include_previous_rank_outside_top_n(spark):
    prior_rows = [
        row(f"C{rank:02d}", 2000, co2_per_capita=float(-rank)) for rank in range(1, 30)
    ]
    top_df = trends.top_polluters_per_capita(
        panel(spark, [*prior_rows, row("C25", 2001), row("New", 2001)]), count=2
    )
    assert_rows(
        top_df.select("year", "place", "country", "previous_place"),
        [
            (2000, 1, "C01", None),
            (2000, 2, "C02", None),
            (2001, 1, "C25", 25),
            (2001, 2, "New", None),
        ],
    )


def test_emission_concentration_matches_pairwise_gini_coefficient(spark):
    emissions = [1.0, 1.0, 2.0, 6.0, 10.0]
    rows = [
        row(f"C{index}", co2=co2) for index, co2 in enumerate([*emissions, 0.0, -3.0])
    ]
    expected_gini = sum(abs(a - b) for a in emissions for b in emissions) / (
        2 * len(emissions) * sum(emissions)
    )
    assert_rows(
        trends.emission_concentration(panel(spark, rows)),
        [(2010, 5, expected_gini, 50.0)],
    )


def test_decomposition_effects_sum_to_total_emission_change(spark):
    start_rows = [
        row(country) for country in ("More people", "Cleaner growth", "Mixed")
    ]
    end_rows = [
        row("More people", 2019, population=2e6, gdp=2e9, co2=2.0),
        row("Cleaner growth", 2019, gdp=2e9),
        row("Mixed", 2019, population=3e6, gdp=7e8, co2=0.4),
    ]
    decade_rows = economy.decompose_emission_changes(
        panel(spark, start_rows + end_rows)
    ).collect()
    decompositions = {decade_row.country: decade_row[-4:] for decade_row in decade_rows}
    assert decompositions["More people"] == pytest.approx((1, 1, 0, 0))
    assert decompositions["Cleaner growth"] == pytest.approx(
        (0, 0, math.log(2), -math.log(2))
    )
    assert (
        sum(decompositions["Mixed"][1:])
        == pytest.approx(-0.6)
        == decompositions["Mixed"][0]
    )


def test_per_capita_mismatch_is_flagged_only_beyond_rounding_tolerance(spark):
    rows = [
        row(co2_per_capita=1.009),
        row(co2_per_capita=1.5),
        row(population=1000.0, co2=0.0, co2_per_capita=0.4),
    ]
    assert_rows(
        entities.per_capita_consistency(panel(spark, [*rows, row(population=0.0)])),
        [(2010, 3, 1, 0.5)],
    )
