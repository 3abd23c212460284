"""Audits of the stored history: missing, partial and duplicate writes, and recorded clustering quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.periods import BATCH_SECONDS, batch_of, seconds_between
from carbon_strata.operators.groups import latest_per_key, rank_within
from carbon_strata.operators.history import cluster_stats
from carbon_strata.operators.profiles import MEASURE_MEANS
from carbon_strata.operators.quantiles import exact_quantiles
from carbon_strata.operators.silhouette import silhouette_score
from carbon_strata.schemas import COUNTRY_KEY, WRITE_KEY
from carbon_strata.session import materialize
from carbon_strata.session import materialize


def result_table_audit(clusters: DataFrame, stats: DataFrame) -> DataFrame:
    """Reconcile country row counts against the statistics for every batch ID and cluster in either table."""
    join_keys = ["batch_id", "cluster"]
    actual_df = clusters.groupBy(*join_keys).agg(F.count("*").alias("country_rows"))
    expected_df = stats.groupBy(*join_keys).agg(
        F.count("*").alias("stats_rows"),
        F.sum("num_countries").alias("stated_countries"),
    )
    status = (
        F.when(F.col("stats_rows") == 0, "no_stats")
        .when(F.col("country_rows") == 0, "no_countries")
        .when(F.col("country_rows") < F.col("stated_countries"), "too_few_countries")
        .when(F.col("country_rows") > F.col("stated_countries"), "too_many_countries")
        .otherwise("ok")
    )
    joined_df = actual_df.join(expected_df, join_keys, "full").fillna(
        0, ["country_rows", "stats_rows", "stated_countries"]
    )
    return joined_df.withColumn("status", status)


def rebuild_cluster_stats(history: DataFrame) -> DataFrame:
    """Recompute each write's cluster statistics from its country rows, to replace missing or partial ones.

    Rows are deduplicated by keeping the highest ``id``. Values are not rounded.
    """
    projected_df = history.select(
        *WRITE_KEY, *COUNTRY_KEY, "id", "cluster", *MEASURE_MEANS
    )
    deduped_df = materialize(
        latest_per_key(projected_df, [*WRITE_KEY, *COUNTRY_KEY], ["id"]).drop(
            "id", *COUNTRY_KEY
        )
    )
    scores = silhouette_score(deduped_df, WRITE_KEY).select(
        *WRITE_KEY, F.col("silhouette").alias("silhouette_score")
    )
    return cluster_stats(deduped_df, WRITE_KEY).join(scores, list(WRITE_KEY), "left")


def reused_batch_ids(
    history: DataFrame, retry_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Find batch IDs written more than once. A write within ``retry_seconds`` of the last is a retry, else a reuse.

    Writes are bucketed into time slots of ``retry_seconds``. All but the first write in a slot are retries,
    so only the slots need sorting, regardless of how many writes a batch ID has.
    """
    writes = history.groupBy(*WRITE_KEY).agg(F.count("*").alias("rows"))
    slots = writes.groupBy(
        "batch_id", batch_of(F.col("processing_time"), retry_seconds).alias("slot")
    ).agg(
        F.count("*").alias("writes"),
        F.sum("rows").alias("rows"),
        F.max_by("rows", "processing_time").alias("last_rows"),
        F.min("processing_time").alias("first_time"),
        F.max("processing_time").alias("last_time"),
    )
    previous_write_time = F.lag("last_time").over(
        Window.partitionBy("batch_id").orderBy("slot")
    )
    gap_seconds = seconds_between(previous_write_time, F.col("first_time"))
    reuse_count = F.count_if(F.col("pause") > retry_seconds)
    batches = (
        slots.withColumn("pause", gap_seconds)
        .groupBy("batch_id")
        .agg(
            F.sum("writes").alias("writes"),
            (F.sum("writes") - 1 - reuse_count).alias("retries"),
            reuse_count.alias("reuses"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            (F.sum("rows") - F.max_by("last_rows", "slot")).alias("superseded_rows"),
        )
    )
    return batches.where(F.col("writes") > 1)


def silhouette_trend(stats: DataFrame) -> DataFrame:
    """Compute daily write counts and the min, mean, exact median and max of the recorded silhouette scores."""
    writes = stats.groupBy(*WRITE_KEY).agg(
        F.max("silhouette_score").cast("double").alias("score")
    )
    scores = materialize(
        writes.select(F.col("processing_time").cast("date").alias("run_date"), "score")
    )
    daily_stats = scores.groupBy("run_date").agg(
        F.count("*").alias("writes"),
        F.count("score").alias("scored_writes"),
        F.min("score").alias("min_score"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    medians = exact_quantiles(scores, ["run_date"], "score", {"median_score": 0.5})
    return daily_stats.join(medians, "run_date", "left").select(
        "run_date",
        "writes",
        "scored_writes",
        "min_score",
        "mean_score",
        "median_score",
        "max_score",
    )


def batch_totals(df: DataFrame, co2_col: str) -> DataFrame:
    """Compute a result table's control totals per batch ID: row count, exact CO2 sum and last write time."""
    return df.groupBy("batch_id").agg(
        F.count("*").alias("rows_saved"),
        F.sum(co2_col).alias("co2_total"),
        F.max("processing_time").alias("last_time"),
    )


def assign_run_numbers(writes: DataFrame) -> DataFrame:
    """Sessionize writes into runs, returning the ``run`` for each batch ID and 15-second ``slot``.

    A gap longer than one slot starts a new run for that batch ID, so retries share a run and reuses do not.
    Runs are numbered from 0 by start time, then by batch ID.
    """
    slots = writes.groupBy(
        "batch_id", batch_of(F.col("processing_time")).alias("slot")
    ).agg(
        F.min("processing_time").alias("first_time"),
        F.max("processing_time").alias("last_time"),
    )
    slot_window = Window.partitionBy("batch_id").orderBy("slot")
    slot_gaps = slots.withColumn(
        "pause",
        seconds_between(F.lag("last_time").over(slot_window), F.col("first_time")),
    )
    run_start = F.when(
        F.col("pause").isNull() | (F.col("pause") > BATCH_SECONDS), F.col("first_time")
    )
    slot_runs = materialize(
        slot_gaps.select(
            "batch_id", "slot", F.max(run_start).over(slot_window).alias("began")
        )
    )
    ranked_runs = rank_within(
        slot_runs.select("began", "batch_id").distinct(), [], ["began", "batch_id"]
    )
    return slot_runs.join(ranked_runs, ["began", "batch_id"]).select(
        "batch_id", "slot", (F.col("place") - 1).alias("run")
    )
