"""Stream monitoring: windowed volume and lateness metrics, and producer sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.periods import BATCH_SECONDS, batch_of, seconds_between
from carbon_strata.operators.messages import json_decode_rows
from carbon_strata.streaming.sinks import StreamJob, upsert_into_table

# How long a producer is idle between passes over its data.
SESSION_GAP_SECONDS = 10


def start_traffic_windows(
    messages: DataFrame,
    folder: str,
    interval: str | None = None,
    window_seconds: int = BATCH_SECONDS,
) -> StreamJob:
    """Maintain total, invalid and late message counts and the maximum delay per event-time window.

    Event time is ``sent_at``, falling back to ``arrived_at`` when null. There is no watermark, so a
    message that arrives hours late is still counted in its original window.
    """
    events_df = json_decode_rows(messages, ["country", "year"]).withColumn(
        "time", F.coalesce("sent_at", "arrived_at")
    )
    windowed_df = events_df.withColumn(
        "period", F.window("time", f"{window_seconds} seconds")
    )
    traffic_df = windowed_df.groupBy(F.col("period.start").alias("window_start")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("country").isNull() | F.col("year").isNull()).alias(
            "unusable"
        ),
        F.count_if(F.col("arrived_at") >= F.col("period.end")).alias("late"),
        F.max(seconds_between(F.col("time"), F.col("arrived_at")))
        .cast("double")
        .alias("max_delay_seconds"),
    )
    return upsert_into_table(traffic_df, ["window_start"], folder, interval)


def start_producer_sessions(
    messages: DataFrame,
    folder: str,
    interval: str | None = None,
    pause_seconds: int = SESSION_GAP_SECONDS,
) -> StreamJob:
    """Sessionize each producer's messages by arrival time. A gap longer than ``pause_seconds`` starts a new session.

    A time slot of ``pause_seconds`` cannot contain a session boundary, so the stream aggregates to one row
    per producer and slot. Each trigger upserts only the changed slots, which are merged into sessions on
    read. This lets a late message still merge two sessions.
    """
    arrivals_df = json_decode_rows(messages, ["year"]).selectExpr(
        "producer",
        "arrived_at first_at",
        "arrived_at last_at",
        "1 messages",
        "year min_year",
        "year max_year",
    )
    agg_funcs = {
        "first_at": F.min,
        "last_at": F.max,
        "messages": F.sum,
        "min_year": F.min,
        "max_year": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    slots_df = arrivals_df.groupBy(
        "producer", batch_of(F.col("first_at"), pause_seconds).alias("slot")
    ).agg(*agg_exprs)
    job = upsert_into_table(slots_df, ["producer", "slot"], folder, interval)

    def read_sessions() -> DataFrame:
        producer_window = Window.partitionBy("producer").orderBy("slot")
        gaps_df = job.read().withColumn(
            "gap",
            seconds_between(F.lag("last_at").over(producer_window), F.col("first_at")),
        )
        sessionized_df = gaps_df.withColumn(
            "session", F.count_if(F.col("gap") > pause_seconds).over(producer_window)
        )
        return (
            sessionized_df.groupBy("producer", "session")
            .agg(*agg_exprs)
            .drop("session")
        )

    return StreamJob(job.query, read_sessions)
