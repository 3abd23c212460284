"""Reports and derived tables built from the stored clustering history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.jobs import migration
from carbon_strata.operators import history, history_audit, movement, silhouette
from carbon_strata.schemas import WRITE_KEY
from carbon_strata.session import run_concurrently, new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.results import COUNTRIES, STATISTICS
from carbon_strata.sources.stores import FolderStore, TableSpec


def cluster_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary view: row count and mean measures per cluster across all stored batches."""
    history.register_views(datasets.stored_clusters(spark, data_dir))
    return spark.table("cluster_analysis")


def top_emitters_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking view: the top ten rows by CO2 per cluster across all stored batches."""
    history.register_views(datasets.stored_clusters(spark, data_dir))
    return spark.table("top_emitters_by_cluster")


def top_countries_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five emitters per cluster for each write."""
    return history.top_countries_per_cluster(datasets.stored_clusters(spark, data_dir))


def cluster_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean CO2 of each tier, using the latest row per country."""
    history_df = datasets.stored_clusters(spark, data_dir)
    projected_df = history_df.select(
        "country", "iso_code", "processing_time", "id", "cluster", "avg_co2"
    )
    return history.cluster_overview(history.current_tiers(projected_df))


def relabel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the clusters of all stored rows so that cluster IDs are consistent across writes."""
    relabelled_df = history.relabel_clusters(datasets.stored_clusters(spark, data_dir))
    return relabelled_df.select(
        "id", "batch_id", "country", "old_cluster", "cluster", "label"
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each write."""
    return silhouette.silhouette_score(
        datasets.stored_clusters(spark, data_dir), WRITE_KEY
    )


def merge_partial_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial profiles from different batches into one weighted profile per country."""
    return history.merge_partial_profiles(datasets.stored_clusters(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between consecutive writes of the same country."""
    return movement.tier_transitions(datasets.stored_clusters(spark, data_dir))


def tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most frequent cluster, number of cluster changes and longest streak."""
    return movement.tier_stability(datasets.stored_clusters(spark, data_dir))


def daily_tier_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the tiers."""
    return movement.daily_tier_snapshot(datasets.stored_clusters(spark, data_dir))


def result_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two result tables to detect missing, partially written or duplicated batches."""
    return history_audit.result_table_audit(
        datasets.stored_clusters(spark, data_dir),
        datasets.stored_cluster_stats(spark, data_dir),
    )


def rebuild_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each write's statistics from its country rows to repair mismatches found by the audit."""
    return history_audit.rebuild_cluster_stats(
        datasets.stored_clusters(spark, data_dir)
    )


def reused_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch IDs written more than once, due to quick retries or reuse after a restart."""
    return history_audit.reused_batch_ids(datasets.stored_clusters(spark, data_dir))


def silhouette_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored silhouette scores by day."""
    return history_audit.silhouette_trend(
        datasets.stored_cluster_stats(spark, data_dir)
    )


def result_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both history tables into a new store in two appends each, and return its control totals."""
    store = FolderStore(spark, new_scratch_path(spark, "results"))

    def copy_and_compute_totals(
        table: TableSpec, df: DataFrame, co2_column: str
    ) -> DataFrame:
        migration.copy_history(df, store, table)
        totals_df = history_audit.batch_totals(store.read(table), co2_column)
        return totals_df.select(F.lit(table.name).alias("table_name"), "*")

    country_totals_df, stats_totals_df = run_concurrently(
        spark,
        [
            lambda: copy_and_compute_totals(
                COUNTRIES.stored, datasets.stored_clusters(spark, data_dir), "avg_co2"
            ),
            lambda: copy_and_compute_totals(
                STATISTICS.stored,
                datasets.stored_cluster_stats(spark, data_dir),
                "avg_co2_cluster",
            ),
        ],
    )
    return country_totals_df.union(stats_totals_df)


def replace_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a table, overwriting a batch's earlier rows whenever it is rewritten."""
    store = FolderStore(spark, new_scratch_path(spark, "history"))
    migration.load_by_batch(datasets.stored_clusters(spark, data_dir), store)
    return store.read(COUNTRIES.stored)


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history into a new store and read back only the latest batch and the largest batch."""
    history_df = datasets.stored_clusters(spark, data_dir)
    store = FolderStore(spark, new_scratch_path(spark, "history"))
    migration.copy_history(history_df, store, COUNTRIES.stored)

    def read_top_batch(lookup_name: str, ranked_df: DataFrame) -> DataFrame:
        batch_ids = [batch_id for (batch_id,) in ranked_df.select("batch_id").take(1)]
        return store.read(COUNTRIES.stored, batch_ids).select(
            F.lit(lookup_name).alias("lookup"), "*"
        )

    latest_df = read_top_batch(
        "latest", history_df.orderBy(F.desc("processing_time"), F.desc("id"))
    )
    return latest_df.union(
        read_top_batch(
            "largest",
            history_df.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id"),
        )
    )


def migrate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate both history tables to a new store with a unique batch ID per run, and validate cluster sizes."""
    store = FolderStore(spark, new_scratch_path(spark, "history"))
    source_dfs = datasets.stored_clusters(
        spark, data_dir
    ), datasets.stored_cluster_stats(spark, data_dir)
    migration.migrate_history(*source_dfs, store)
    return migration.migrated_countries(store)


def current_tier_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history, one time range at a time, into a table holding the latest row per country."""
    table = migration.current_tier_table(
        spark, new_scratch_path(spark, "current-tiers")
    )
    for period_df in migration.split_by_time_range(
        datasets.stored_clusters(spark, data_dir)
    ):
        table.upsert(period_df)
    return table.read()
