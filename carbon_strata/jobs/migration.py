"""Migrate an existing result history into this library's tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carbon_strata.functions.periods import batch_of, timestamp_literal
from carbon_strata.operators.groups import latest_per_key, salted_join
from carbon_strata.operators.history import last_write_times
from carbon_strata.operators.history_audit import assign_run_numbers
from carbon_strata.schemas import COUNTRY_KEY, STORED_CLUSTERS, WRITE_KEY
from carbon_strata.session import materialize
from carbon_strata.sources.results import COUNTRIES, STATISTICS
from carbon_strata.sources.stores import AppendResult, Store, TableSpec, try_append
from carbon_strata.sources.tables import KeyedTable

MIGRATED_COUNTRIES, MIGRATED_STATISTICS = (
    replace(
        table,
        schema=StructType([*table.schema, StructField("old_batch_id", LongType())]),
    )
    for table in (COUNTRIES.stored, STATISTICS.stored)
)


def split_by_time_range(history: DataFrame, num_splits: int = 2) -> list[DataFrame]:
    """Split the history into equal-width ``processing_time`` ranges, earliest first."""
    min_time, max_time = history.agg(
        F.min("processing_time"), F.max("processing_time")
    ).first()
    if min_time is None:
        return [history]
    splits, remaining = [], history
    for i in range(1, num_splits):
        is_earlier = F.col("processing_time") < timestamp_literal(
            min_time + (max_time - min_time) * i / num_splits
        )
        splits.append(remaining.where(is_earlier))
        remaining = history.where(~is_earlier)
    return [*splits, remaining]


def copy_history(
    history: DataFrame, store: Store, table: TableSpec, appends: int = 2
) -> list[AppendResult]:
    """Append the history to a table unchanged, one time range at a time. Raise on the first failed append."""
    results = []
    for period_df in split_by_time_range(history, appends):
        results.append(try_append(store, table, period_df))
        if not results[-1].succeeded:
            raise RuntimeError(
                f"append {len(results)} of {appends} to {table.name} failed"
            ) from results[-1].error
    return results


def apply_writes(df: DataFrame, store: Store, writes: DataFrame | None = None) -> None:
    """Replace each batch's stored country rows with its latest write in ``df``, if that write is newer.

    ``writes`` restricts the candidates to the given batch ids and times. Duplicate countries within a write
    are resolved by keeping the row with the highest id. Safe to rerun after a partial failure.
    """
    incoming_times = last_write_times(df if writes is None else writes)
    stored_times = last_write_times(store.read(COUNTRIES.stored)).withColumnRenamed(
        "processing_time", "held_time"
    )
    newer = materialize(
        incoming_times.join(stored_times, "batch_id", "left").where(
            "nvl(processing_time > held_time, true)"
        )
    )
    store.retire_in_bulk(
        COUNTRIES.stored, newer.where("held_time IS NOT NULL").select("batch_id")
    )
    new_rows = salted_join(
        df, newer.select(*WRITE_KEY), WRITE_KEY, "left_semi", spread_by=["id"]
    )
    store.append(
        COUNTRIES.stored,
        latest_per_key(new_rows, ["batch_id", *COUNTRY_KEY], ["id"]),
        bulk=True,
    )


def load_by_batch(history: DataFrame, store: Store) -> None:
    """Load the first write of every batch, then apply its retries and rewrites on top."""
    apply_writes(
        history,
        store,
        history.groupBy("batch_id").agg(
            F.min("processing_time").alias("processing_time")
        ),
    )
    apply_writes(history, store)


def migrate_history(countries: DataFrame, statistics: DataFrame, store: Store) -> None:
    """Store each run of a legacy history once under a new ``batch_id``, keeping the original as ``old_batch_id``.

    A run's retries are deduplicated to the latest row per country and per cluster. Rows already in the
    store are skipped, so an interrupted migration can be resumed by rerunning it.
    """
    runs = materialize(
        assign_run_numbers(
            countries.select(*WRITE_KEY).union(statistics.select(*WRITE_KEY))
        )
    )
    for table, df in (
        (MIGRATED_COUNTRIES, countries),
        (MIGRATED_STATISTICS, statistics),
    ):
        with_slot = df.withColumn("slot", batch_of(F.col("processing_time")))
        with_run = salted_join(with_slot, runs, ["batch_id", "slot"], spread_by=["id"])
        deduplicated = latest_per_key(
            with_run, ["run", *table.key], ["processing_time", "id"]
        )
        renumbered = deduplicated.withColumns(
            {"old_batch_id": F.col("batch_id"), "batch_id": F.col("run")}
        )
        store.append(
            table,
            renumbered.join(store.read(table).select("id"), "id", "left_anti"),
            bulk=True,
        )


def migrated_countries(store: Store) -> DataFrame:
    """Join migrated country rows to their cluster statistics; ``complete`` marks clusters whose row count matches."""
    countries = store.read(MIGRATED_COUNTRIES)
    cluster_key = ["batch_id", "cluster"]
    statistics = store.read(MIGRATED_STATISTICS).select(
        *cluster_key, "num_countries", "silhouette_score"
    )
    cluster_summary = (
        countries.groupBy(*cluster_key).count().join(statistics, cluster_key, "left")
    )
    return salted_join(
        countries, cluster_summary, cluster_key, spread_by=["id"]
    ).select(
        "id",
        F.col("batch_id").alias("new_batch_id"),
        F.col("old_batch_id").alias("batch_id"),
        *COUNTRY_KEY,
        "avg_co2",
        "cluster",
        "num_countries",
        "silhouette_score",
        F.col("num_countries").eqNullSafe(F.col("count")).alias("complete"),
    )


def current_tier_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest stored row per country. Increments can be merged in any order."""
    return KeyedTable(
        spark, path, STORED_CLUSTERS, COUNTRY_KEY, order=["processing_time", "id"]
    )
