"""Builders for test rows and small DataFrames. All names and values in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.schemas import MESSAGE, PANEL, STORED_CLUSTERS
from carbon_strata.session import create_local_df

START = datetime(2026, 3, 8, 2, 30)
FIRST_BATCH = int((START - datetime(1970, 1, 1)).total_seconds()) // 15
LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
PANEL_HEADER = "country,year,iso_code,population,gdp,co2,co2_per_capita"


def timestamp_at(seconds: float) -> datetime:
    """Return ``START`` plus ``seconds``. ``START`` falls in a DST gap in the test session's time zone."""
    return START + timedelta(seconds=seconds)


def row(
    country="A",
    year=2010,
    iso_code="AAA",
    population=1e6,
    gdp=1e9,
    co2=1.0,
    co2_per_capita=1.0,
) -> dict:
    return dict(
        zip(
            PANEL.names, (country, year, iso_code, population, gdp, co2, co2_per_capita)
        )
    )


def make_country_series(
    country: str, years: Iterable[int] = range(2008, 2013), **overrides
) -> list[dict]:
    """Build one row per year for a country, with the same values in every year."""
    return [
        row(country, year, **{"iso_code": country[:10], **overrides}) for year in years
    ]


def panel(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, PANEL)


def message(
    payload: Mapping | bytes | None,
    arrived: float = 0,
    sent: float | None = None,
    producer="feeder",
) -> dict:
    encoded = json.dumps(payload).encode() if isinstance(payload, Mapping) else payload
    sent_at = None if sent is None else timestamp_at(sent)
    return {
        "producer": producer,
        "sent_at": sent_at,
        "arrived_at": timestamp_at(arrived),
        "payload": encoded,
    }


def assign_message_ids(messages: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    return [
        {"message_id": message_id, **fields}
        for message_id, fields in enumerate(messages, first_id)
    ]


def make_message_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, assign_message_ids(messages), MESSAGE)


def stored(
    country="A",
    cluster=0,
    batch_id=0,
    time: float = 0,
    co2="1",
    per_capita="1",
    population="1",
) -> dict:
    features = {
        "avg_co2": co2,
        "avg_co2_per_capita": per_capita,
        "avg_population": population,
    }
    return {
        "batch_id": batch_id,
        "country": country,
        "iso_code": country[:10],
        "cluster": cluster,
        "processing_time": timestamp_at(time),
        **{
            name: None if value is None else Decimal(str(value))
            for name, value in features.items()
        },
    }


def history(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(
        spark,
        [{"id": row_id, **fields} for row_id, fields in enumerate(rows, 1)],
        STORED_CLUSTERS,
    )


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines, 1)
    ]


TIERED_COUNTRIES = {
    "L1": make_country_series(
        "L1", population=1e6, gdp=1e9, co2=1.0, co2_per_capita=1.0
    ),
    "L2": make_country_series(
        "L2", population=2e6, gdp=2e9, co2=2.0, co2_per_capita=1.0
    ),
    "M1": make_country_series(
        "M1", population=2e7, gdp=1e11, co2=100.0, co2_per_capita=5.0
    ),
    "M2": make_country_series(
        "M2", population=2.2e7, gdp=1.1e11, co2=110.0, co2_per_capita=5.0
    ),
    "H1": make_country_series(
        "H1", population=1e8, gdp=1e12, co2=1000.0, co2_per_capita=10.0
    ),
    "H2": make_country_series(
        "H2", population=1.1e8, gdp=1.1e12, co2=1100.0, co2_per_capita=10.0
    ),
}
EXCLUDED_COUNTRIES = {
    "Short": make_country_series("Short", range(2009, 2013)),
    "NoCo2": make_country_series("NoCo2", co2=None),
    "NoGdp": make_country_series("NoGdp", gdp=None),
    "Old": make_country_series("Old", range(2005, 2010)),
    "World": make_country_series("World", iso_code=None, co2=30000.0),
}
SAMPLE_PANEL_ROWS = [
    fields
    for rows in (*TIERED_COUNTRIES.values(), *EXCLUDED_COUNTRIES.values())
    for fields in rows
]
SAMPLE_PANEL_TIERS = [("L1", 0), ("L2", 0), ("M1", 1), ("M2", 1), ("H1", 2), ("H2", 2)]
