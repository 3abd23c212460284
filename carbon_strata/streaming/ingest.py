"""Ingest the stream into tables of cleaned rows, quarantined messages, deduplicated rows and latest values.

Each job takes a message stream, a folder for its checkpoint and table, and an optional
trigger interval. Results are independent of trigger boundaries and restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.operators.groups import latest_per_key
from carbon_strata.operators.messages import (
    country_messages,
    json_decode_rows,
    payload_bytes,
    get_rejection_reason,
)
from carbon_strata.schemas import MEASURES, PANEL_COLUMNS, PANEL_KEY
from carbon_strata.streaming.sinks import (
    StreamJob,
    append_to_table,
    append_updates,
    upsert_into_table,
)


def start_ingest(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append the id and cleaned fields of each valid country message."""
    return append_to_table(
        country_messages(messages).select("message_id", *PANEL_COLUMNS),
        folder,
        interval,
    )


def start_quarantine(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Quarantine anything that is not a valid country message, with its rejection reason and raw payload."""
    classified_df = json_decode_rows(messages).select(
        "message_id",
        "producer",
        "arrived_at",
        get_rejection_reason().alias("reason"),
        payload_bytes().alias("payload_bytes"),
        "payload",
    )
    return append_to_table(
        classified_df.where(F.col("reason").isNotNull()), folder, interval
    )


def start_drop_replays(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Deduplicate country rows across the entire stream, appending each row when it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new when its first and latest occurrences are in the same trigger.
    """
    # Adding 0.0 normalizes -0.0 to 0.0. In a streaming query, current_timestamp() is the trigger's timestamp.
    normalized_df = country_messages(messages).withColumns(
        {name: F.col(name) + 0.0 for name in MEASURES}
    )
    deduplicated_df = (
        normalized_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*PANEL_COLUMNS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return append_updates(
        deduplicated_df.where("is_new").drop("is_new"), folder, interval
    )


def current_messages(
    messages: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Return the latest message per country and year by ``sent_at``. Nulls sort oldest; ties use the highest id."""
    columns = ["country", "year", "iso_code", *measures, "message_id", "sent_at"]
    return latest_per_key(
        country_messages(messages, measures).select(*columns),
        PANEL_KEY,
        ["sent_at", "message_id"],
    )


def start_latest_values(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert the latest values for each country and year, ignoring stale messages that arrive out of order."""
    return upsert_into_table(current_messages(messages), PANEL_KEY, folder, interval)
