"""Tests for message encoding, decoding and transport. The corrupt payloads are synthetic test data."""

import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbon_strata.jobs.publish import publish_rows
from carbon_strata.operators.cleaning import country_rows, nan_to_null
from carbon_strata.operators.messages import (
    country_messages,
    json_decode_rows,
    json_encode_rows,
    get_rejection_reason,
    with_batch_id,
)
from carbon_strata.schemas import MESSAGE, PANEL_COLUMNS
from carbon_strata.session import create_local_df
from carbon_strata.sources.topics import (
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.builders import message, make_message_df, panel, row
from tests.compare import assert_rows

NULL_ROW = dict.fromkeys(PANEL_COLUMNS)

# Each case is (payload, expected decoded row, rejection reason or None for a valid country message).
CASES = [
    (row(), row(), None),
    (row(gdp=math.nan), row(gdp=math.nan), None),
    (row(gdp="NaN"), row(gdp=math.nan), None),
    (row(gdp="-Infinity", co2=math.inf), row(gdp=-math.inf, co2=math.inf), None),
    (row(gdp="1.5"), row(gdp=None), None),
    (row(gdp={"co2": 9}, population=True), row(gdp=None, population=None), None),
    (row(gdp=7), row(gdp=7.0), None),
    (row() | {"extra": [{"year": 1}]}, row(), None),
    (row(iso_code=""), row(iso_code=""), None),
    (row(iso_code="nan"), row(iso_code="nan"), None),
    (row(country=math.nan), row(country='"NaN"'), None),
    (row(iso_code=math.nan), row(iso_code='"NaN"'), "roll_up"),
    (row(iso_code="NaN"), row(iso_code="NaN"), "roll_up"),
    (row(iso_code=None), row(iso_code=None), "roll_up"),
    (row(year=1990.0), row(year=None), "no_year"),
    (row(year="1990"), row(year=None), "no_year"),
    (row(year=2**31), row(year=None), "no_year"),
    ({"Country": "A", "year": 1990}, NULL_ROW | {"year": 1990}, "no_country"),
    (b'{"country": "A", "year": 1990, "co2": 1', NULL_ROW, "unreadable"),
    (b'{"country": "A", "year": "19', NULL_ROW, "unreadable"),
    (b'{"country": "A", "year": 1990, "iso_code": "AA', NULL_ROW, "unreadable"),
    (b'[{"country": "A", "year": 1990}]', NULL_ROW, "unreadable"),
    (b"{'country': 'A'}", NULL_ROW, "unreadable"),
    (b"\xff\xfe", NULL_ROW, "unreadable"),
    (b"", NULL_ROW, "empty_payload"),
    (None, NULL_ROW, "empty_payload"),
]


def test_each_payload_decodes_field_by_field(spark):
    decoded_df = json_decode_rows(
        make_message_df(spark, [message(payload) for payload, _, _ in CASES])
    )
    expected = [
        (message_id, *fields.values(), reason)
        for message_id, (_, fields, reason) in enumerate(CASES, 1)
    ]
    assert_rows(
        decoded_df.select("message_id", *PANEL_COLUMNS, get_rejection_reason()),
        expected,
    )


@pytest.mark.parametrize("columns", [PANEL_COLUMNS, ["country", "year"]])
def test_truncated_payloads_decode_to_all_nulls(spark, columns):
    payload = message(
        row("Caf\u00e9", gdp=math.nan, co2="1.5") | {"note": {"tags": ["a"]}}
    )["payload"]
    truncated_df = make_message_df(
        spark, [message(payload[:length]) for length in range(len(payload))]
    )
    assert_rows(
        json_decode_rows(truncated_df, columns).select(*columns).distinct(),
        [[None] * len(columns)],
    )


def test_country_messages_keeps_only_messages_without_rejection_reason(spark):
    valid_df = country_messages(
        make_message_df(spark, [message(payload) for payload, _, _ in CASES])
    )
    assert_rows(
        valid_df.select("message_id"),
        [(message_id,) for message_id, case in enumerate(CASES, 1) if case[2] is None],
    )
    assert valid_df.where(F.isnan("gdp")).isEmpty()


MEASURE_STRATEGY = st.none() | st.floats()
ROW_STRATEGY = st.builds(
    row,
    st.none() | st.text(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.text(),
    *[MEASURE_STRATEGY] * 4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(ROW_STRATEGY, min_size=10, max_size=30))
def test_json_round_trips_and_cleaning_is_idempotent(spark, rows):
    panel_df = panel(spark, rows)
    assert (
        json_decode_rows(json_encode_rows(panel_df)).drop("payload").collect()
        == nan_to_null(panel_df).collect()
    )
    assert (
        country_rows(country_rows(panel_df)).collect()
        == country_rows(panel_df).collect()
    )


def test_batch_ids_are_floored_relative_to_unix_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500),
        datetime(1970, 1, 1, 0, 0, 14, 999999),
        datetime(1970, 1, 2),
    ]
    messages_df = create_local_df(
        spark, [{"arrived_at": timestamp} for timestamp in timestamps], MESSAGE
    )
    assert [message.batch_id for message in with_batch_id(messages_df).collect()] == [
        -1,
        0,
        5760,
    ]


def test_publishing_appends_messages_with_unique_ids(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_rows(panel(spark, [row()] * 20), topic, "first")
    publish_rows(panel(spark, [row()] * 30), topic, "second")
    assert_rows(
        topic.backlog(spark).groupBy("producer").count(),
        [("first", 20), ("second", 30)],
    )
    assert topic.backlog(spark).select("message_id").distinct().count() == 50


def test_kafka_records_preserve_message_envelope(spark):
    arrived_at = datetime(2026, 11, 1, 4, 15, 0, 123456)
    broker_columns = {
        "partition": F.lit(3),
        "offset": F.lit(9),
        "timestamp": F.lit(arrived_at.replace(tzinfo=timezone.utc)),
    }
    kafka_df = to_kafka_records(
        json_encode_rows(panel(spark, [row()])), "feeder"
    ).withColumns(broker_columns)

    messages_df = from_kafka_records(kafka_df)
    assert messages_df.dtypes == make_message_df(spark, []).dtypes
    received = json_decode_rows(messages_df).first()
    assert (received.message_id, received.producer, received.arrived_at) == (
        3 * 2**47 + 9,
        "feeder",
        arrived_at,
    )
    assert received.sent_at is not None and received.country == "A"

    headerless_message = from_kafka_records(
        kafka_df.withColumn("headers", F.when(F.lit(False), F.col("headers")))
    ).first()
    assert (headerless_message.producer, headerless_message.sent_at) == (None, None)
