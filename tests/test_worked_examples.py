"""Test named queries on small synthetic inputs against hand-calculated results: ties, nulls and boundary years."""

import math
from collections.abc import Sequence
from decimal import Decimal

import pytest

from carbon_strata.plans.catalog import named_queries
from carbon_strata.schemas import PANEL
from tests.builders import (
    timestamp_at,
    message,
    assign_message_ids,
    row,
    make_country_series,
    stored,
)
from tests.compare import assert_rows
from tests.odd_tables import SCHEMAS, write_table

SECONDS_PER_DAY = 86_400
NAN, INF = math.nan, math.inf


def wide(*rows: dict) -> dict:
    return {"emissions_wide": rows}


def topic(*messages: dict) -> dict:
    return {"topic_messages": assign_message_ids(messages)}


def results(countries: Sequence[dict] = (), statistics: Sequence[dict] = ()) -> dict:
    tables = {"stored_clusters": countries, "stored_cluster_stats": statistics}
    return {
        name: [{"id": row_id, **fields} for row_id, fields in enumerate(rows, 1)]
        for name, rows in tables.items()
    }


def make_stats_row(cluster=0, batch_id=0, time=0, size=1, score=None) -> dict:
    fields = {
        "batch_id": batch_id,
        "cluster": cluster,
        "processing_time": timestamp_at(time),
        "num_countries": size,
    }
    return {**fields, "silhouette_score": score and Decimal(score)}


def make_yearly_rows(
    country: str, measure: str, values_by_year: dict[int, float]
) -> list[dict]:
    return [
        row(country, year, **{measure: value}) for year, value in values_by_year.items()
    ]


EDGE_CASE_INPUT = wide(
    row("A", 1799, gdp=None),
    row("A", 1800, co2=NAN),
    row("World", 1950, None),
    row("", 2022, gdp=INF),
    row(None, 2023, gdp=NAN),
)
TWO_SERIES_INPUT = wide(
    *make_yearly_rows("A", "co2", {2000: 10.0, 2001: 5.0, 2003: 20.0}),
    row("A", 2000, co2=8.0),
    *make_yearly_rows("B", "co2", {2000: 30.0, 2001: 45.0, 2002: INF}),
    row("World", 2000, None, co2=999.0),
)
CORRECTIONS_INPUT = topic(
    message(row(co2=1.0), sent=5),
    message(row(co2=2.0, gdp=NAN), sent=5),
    message(row(co2=1.0), sent=4),
    message(row(co2=3.0), sent=None),
    message(row("B", co2=INF)),
    message(row("World", iso_code=NAN)),
)

EXAMPLES = {
    "exploration_report": (
        EDGE_CASE_INPUT,
        [
            ("raw", 5, 7, 5, 4, 3, 1799, 2023),
            ("since_1800", 4, 7, 4, 4, 3, 1800, 2023),
            ("seven_columns", 4, 7, 4, 4, 3, 1800, 2023),
            ("countries_only", 3, 7, 3, 3, 2, 1800, 2023),
            ("since_1950", 3, 7, 3, 3, 2, 1950, 2023),
            ("until_2022", 2, 7, 1, 1, 2, 1950, 2022),
            ("complete", 1, 7, 0, 0, 1, 2022, 2022),
        ],
    ),
    "table_info": (
        EDGE_CASE_INPUT,
        [
            (
                position,
                column.name,
                column.dataType.simpleString(),
                non_null_count,
                5,
                7,
            )
            for position, (column, non_null_count) in enumerate(
                zip(PANEL, [4, 5, 4, 5, 3, 4, 5]), 1
            )
        ],
    ),
    "preview": (
        wide(
            row("a"),
            row(None),
            row("B", 2022, co2=NAN),
            row("B", 2022),
            row(" z", 1950),
            row("A", 1949),
            row("c"),
        ),
        [
            (position, *fields.values())
            for position, fields in enumerate(
                [
                    row(" z", 1950),
                    row("B", 2022),
                    row("B", 2022, co2=None),
                    row("a"),
                    row("c"),
                ],
                1,
            )
        ],
    ),
    "missing_ranking": (
        wide(
            row(year=1799, gdp=None),
            row(year=1800, gdp=NAN, co2=None),
            row(year=1950, gdp=INF),
            row("", 1950),
        ),
        [
            ("raw", "gdp", 50.0, 1),
            ("raw", "co2", 25.0, 2),
            *[(stage, "co2", 100 / 3, 1) for stage in ("since_1800", "seven_columns")],
            *[(stage, "gdp", 100 / 3, 2) for stage in ("since_1800", "seven_columns")],
        ],
    ),
    "coverage_by_year": (
        EDGE_CASE_INPUT,
        [(1950, 1, 1, 0), (2022, 1, 1, 0), (2023, 1, 0, 1)],
    ),
    "aggregate_entities": (
        wide(
            *[row("W", 1800, None)] * 2,
            row("W"),
            row(None, 2000, None),
            row("Old", 1799, None),
            row("E", 2000, ""),
        ),
        [("W", 2, 2), (None, 1, 2)],
    ),
    "value_counts": (
        wide(
            *make_country_series("A", [1949, 1950, 2022, 2022, 2023]),
            row("a", iso_code=None),
            row(""),
            row(None),
        ),
        [("A", 3), ("a", 1), ("", 1)],
    ),
    "top_countries_by_mean": (
        wide(
            *make_yearly_rows(
                "B", "co2", {1949: 99.0, 1950: 1.0, 2000: NAN, 2022: 3.0}
            ),
            row("A", co2=2.0),
            row("0", co2=None),
        ),
        [(1, "A", 2.0), (2, "B", 2.0), (3, "0", None)],
    ),
    "feature_correlation_screen": (
        wide(
            row(year=1800, co2=1.0, gdp=3.0, population=None),
            row(co2=2.0, gdp=1.0, population=INF),
            row(co2=3.0, gdp=2.0),
            row(co2=4.0, gdp=NAN, population=None),
            row(year=1799, co2=9.0),
            row(co2=INF),
        ),
        [
            ("gdp", 3, 75.0, -0.5),
            ("population", 1, 25.0, None),
            ("co2_per_capita", 4, 100.0, None),
        ],
    ),
    "panel_key_conflicts": (
        wide(
            row(co2=None),
            row(co2=NAN),
            *[row("B", co2=co2) for co2 in (0.0, -0.0, 2.0)],
            row("C"),
            *[row(None)] * 2,
        ),
        [("A", 2010, 2, 1, None, None), ("B", 2010, 3, 2, 0.0, 2.0)],
    ),
    "name_code_conflicts": (
        wide(
            row("b", 1990, "X"),
            row("B", None, "X"),
            row("C", 2000, "Y"),
            row("C", 2001, None),
        ),
        [("b", "X", 2, 1, 1, 1990, 1990, "B"), ("B", "X", 2, 1, 1, None, None, "B")],
    ),
    "global_co2_growth": (
        TWO_SERIES_INPUT,
        [
            (2000, 2, 40.0, None, 40.0),
            (2001, 2, 50.0, 25.0, 90.0),
            (2003, 1, 20.0, None, 110.0),
        ],
    ),
    "country_yearly_trend": (
        TWO_SERIES_INPUT,
        [
            ("A", "AAA", 2000, 10.0, None, 10.0, 25.0),
            ("A", "AAA", 2001, 5.0, -50.0, 15.0, 10.0),
            ("A", "AAA", 2003, 20.0, None, 35.0, 100.0),
            ("B", "AAA", 2000, 30.0, None, 30.0, 75.0),
            ("B", "AAA", 2001, 45.0, 50.0, 75.0, 90.0),
        ],
    ),
    "emission_shock_years": (TWO_SERIES_INPUT, [(2001, 2, 1, 25.0, False)]),
    "top_polluters_total": (
        wide(
            *make_yearly_rows("B", "co2", {1750: 7.0, 2024: -1.0}),
            *[row("A", co2=6.0)] * 2,
            row("C", co2=8.0),
        ),
        [
            (1, "C", "AAA", 8.0, 1, 40.0),
            (2, "A", "AAA", 6.0, 1, 30.0),
            (3, "B", "AAA", 6.0, 2, 30.0),
        ],
    ),
    "improvers_and_worseners": (
        wide(
            *make_yearly_rows(
                "A",
                "co2_per_capita",
                {2009: 1.0, 2010: 8.0, 2015: 99.0, 2022: 2.0, 2023: 50.0},
            ),
            *make_yearly_rows("B", "co2_per_capita", {2011: 3.0, 2012: 3.0, 2013: NAN}),
            row("Once"),
        ),
        [
            ("A", "AAA", 2010, 2022, 8.0, 2.0, -0.5, "improved"),
            ("B", "AAA", 2011, 2012, 3.0, 3.0, 0.0, "unchanged"),
        ],
    ),
    "wealth_quintile_efficiency": (
        wide(
            *[
                row(name, co2=float(n), co2_per_capita=2.0 * n)
                for n, name in enumerate("ABCDEF")
            ],
            row("Z", gdp=0.0),
        ),
        [
            (2010, 1, 2, 1000.0, 1.0, 0.5),
            *[(2010, n, 1, 1000.0, 2.0 * n, float(n)) for n in range(2, 6)],
        ],
    ),
    "growth_decoupling": (
        wide(
            *[row(name, 2000) for name in "ABCD"],
            row("A", 2009, co2=0.5),
            *[
                row(name, 2009, gdp=2e9, co2=co2)
                for name, co2 in zip("BCD", (0.5, 1.0, 2.0))
            ],
            row("D", 2010),
        ),
        [
            ("A", "AAA", 2000, 2000, 2009, 1.0, 0.5, "no_growth"),
            ("B", "AAA", 2000, 2000, 2009, 2.0, 0.5, "absolute"),
            ("C", "AAA", 2000, 2000, 2009, 2.0, 1.0, "relative"),
            ("D", "AAA", 2000, 2000, 2009, 2.0, 2.0, "coupled"),
        ],
    ),
    "country_eligibility": (
        wide(
            *make_country_series("Edges", [1899, 1900, 1901, 1902, 2022, 2023]),
            *make_country_series("Same", [2010] * 5),
            *make_country_series("Old", range(2005, 2010)),
            *make_country_series("Poor", gdp=NAN, population=None),
            *make_country_series("Vast", gdp=INF),
        ),
        [
            ("Edges", "Edges", 4, "too_few_rows"),
            ("Same", "Same", 5, "complete"),
            ("Old", "Old", 5, "no_recent_co2"),
            ("Poor", "Poor", 5, "no_gdp"),
            ("Vast", "Vast", 5, "infinite_value"),
        ],
    ),
    "top_countries_per_cluster": (
        results(
            [
                stored("a"),
                stored("B"),
                stored("A", co2=None),
                stored("C", co2="2"),
                stored("D", time=1),
            ]
        ),
        [
            *[
                (0, timestamp_at(0), 0, rank, name, co2, 1, None)
                for rank, (name, co2) in enumerate(
                    [("C", 2), ("B", 1), ("a", 1), ("A", None)], 1
                )
            ],
            (0, timestamp_at(1), 0, 1, "D", 1, 1, None),
        ],
    ),
    "merge_partial_profiles": (
        results(
            [
                *[
                    {
                        **stored(batch_id=batch_id, co2="1"),
                        "data_points": 3,
                        "first_year": 1990,
                    }
                    for batch_id in (0, 1)
                ],
                {
                    **stored(co2="5", population=None),
                    "data_points": 1,
                    "last_year": 2020,
                },
                {**stored(co2="99"), "data_points": 0},
            ]
        ),
        [("A", "A", 2, 4, 2.0, 1.0, None, 1.0, 1990, 2020)],
    ),
    "daily_tier_snapshot": (
        results(
            [
                stored("A", 2),
                stored("A", 0, co2="4"),
                stored("B", 0, co2=None),
                stored("A", 1, time=2 * SECONDS_PER_DAY),
            ]
        ),
        [
            *[
                (timestamp_at(day * SECONDS_PER_DAY).date(), 0, 2, 4.0)
                for day in (0, 1)
            ],
            (timestamp_at(2 * SECONDS_PER_DAY).date(), 0, 1, None),
            (timestamp_at(2 * SECONDS_PER_DAY).date(), 1, 1, 1.0),
        ],
    ),
    "result_table_audit": (
        results(
            [stored(cluster=cluster) for cluster in (0, 2, 3, 3, 4, 4)],
            [
                make_stats_row(1),
                make_stats_row(2, size=2),
                make_stats_row(3),
                make_stats_row(4),
                make_stats_row(4, time=99),
            ],
        ),
        [
            (0, 0, 1, 0, 0, "no_stats"),
            (0, 1, 0, 1, 1, "no_countries"),
            (0, 2, 1, 1, 2, "too_few_countries"),
            (0, 3, 2, 1, 1, "too_many_countries"),
            (0, 4, 2, 2, 2, "ok"),
        ],
    ),
    "rebuild_cluster_stats": (
        results(
            [
                stored("A", co2="9"),
                stored("A", co2="0"),
                stored("B", co2="2"),
                stored("C", 1, co2="4"),
            ]
        ),
        [
            (0, timestamp_at(0), 0, 2, 1.0, 1.0, None, 0.25),
            (0, timestamp_at(0), 1, 1, 4.0, 1.0, None, 0.25),
        ],
    ),
    "reused_batch_ids": (
        results(
            [*[stored(time=time) for time in (0, 0, 15, 30.000001)], stored(batch_id=1)]
        ),
        [(0, 3, 1, 1, timestamp_at(0), timestamp_at(30.000001), 3)],
    ),
    "silhouette_trend": (
        results(
            statistics=[
                make_stats_row(0, score="0.1"),
                make_stats_row(1, score="0.2"),
                make_stats_row(time=1, score="0.5"),
                make_stats_row(time=2),
                make_stats_row(time=SECONDS_PER_DAY),
            ]
        ),
        [
            (timestamp_at(0).date(), 3, 2, 0.2, 0.35, 0.35, 0.5),
            (timestamp_at(SECONDS_PER_DAY).date(), 1, 0, None, None, None, None),
        ],
    ),
    "migrate_history": (
        results(
            [
                stored(time=0),
                stored(time=30, co2="2"),
                stored(time=45.000001),
                stored("B", batch_id=7, time=-5),
            ],
            [
                make_stats_row(time=15, score="0.5"),
                make_stats_row(batch_id=9, time=1),
                make_stats_row(batch_id=7, size=2),
            ],
        ),
        [
            (4, 0, 7, "B", "B", 1, 0, 2, None, False),
            (2, 1, 0, "A", "A", 2, 0, 1, 0.5, True),
            (3, 3, 0, "A", "A", 1, 0, None, None, False),
        ],
    ),
    "topic_delivery_audit": (
        wide(*[row(year=year) for year in (1899, 1900, 2022)], row("Unsent"))
        | topic(
            *[message(row(year=year)) for year in (1899, 1900, 1900)], message(row("a"))
        ),
        [
            ("A", "AAA", 1, 1, 1, 3, 2),
            ("Unsent", "AAA", 0, 1, 0, 0, 0),
            ("a", "AAA", 0, 0, 1, 1, 1),
        ],
    ),
    "batch_split_bias": (
        topic(
            *[message(row(co2=1.0), 14.999999)] * 5,
            *[message(row(co2=10.0), 15)] * 4,
            message(row("B", co2=INF)),
        ),
        [("A", "AAA", 2, 4, 5.0, 1.0, 1.0), ("B", "AAA", 1, 1, None, None, None)],
    ),
    "approx_frequent_countries": (
        topic(
            *[message(row())] * 2996,
            *[message(row("B", iso_code=None))] * 3,
            message(row("C")),
            message(b"junk"),
        ),
        [("A", 2996, 3000), ("B", 3, 3000)],
    ),
    "stream_drop_replays": (
        CORRECTIONS_INPUT,
        [
            tuple(fields.values())
            for fields in (
                row(),
                row(co2=2.0, gdp=None),
                row(co2=3.0),
                row("B", co2=INF),
            )
        ],
    ),
    "stream_latest_values": (
        CORRECTIONS_INPUT,
        [
            (*row(co2=2.0, gdp=None).values(), 2, timestamp_at(5)),
            (*row("B", co2=INF).values(), 5, None),
        ],
    ),
    "stream_yearly_totals": (CORRECTIONS_INPUT, [(2010, 2, 1, 1, 2.0)]),
    "stream_traffic_windows": (
        topic(
            message(row(), 15, sent=0),
            message(b"junk", 14.5),
            message(row(), 1, sent=15),
        ),
        [(timestamp_at(0), 2, 1, 1, 15.0), (timestamp_at(15), 1, 0, 0, -14.0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_named_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    for table, rows in tables.items():
        write_table(
            tmp_path / f"{table}.parquet",
            rows,
            {**SCHEMAS, "emissions_wide": PANEL}[table],
        )
    assert_rows(named_queries()[name](spark, str(tmp_path)), expected)
