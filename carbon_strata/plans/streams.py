"""Run each streaming job until it catches up with the topic, in a new subdirectory of the shared directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbon_strata.functions.labels import tier_label
from carbon_strata.operators.centres import TierModel, current_model
from carbon_strata.operators.profiles import MEASURE_MEANS
from carbon_strata.session import new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.results import COUNTRIES, STATISTICS, ResultHistory
from carbon_strata.sources.stores import FolderStore
from carbon_strata.streaming import ingest, monitoring, recovery, running, scoring
from carbon_strata.streaming.consumer import LIVE_INTERVAL, start_consumer
from carbon_strata.streaming.sinks import StreamJob


def _create_store_and_checkpoint(spark: SparkSession) -> tuple[FolderStore, str]:
    """Return an empty result store and its checkpoint path."""
    base_dir = new_scratch_path(spark, "consumer")
    return FolderStore(spark, f"{base_dir}/results"), f"{base_dir}/checkpoint"


def _run_consumer(spark: SparkSession, data_dir: str) -> ResultHistory:
    store, checkpoint_path = _create_store_and_checkpoint(spark)
    start_consumer(datasets.topic(data_dir), store, checkpoint_path).finish()
    return ResultHistory(store)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamJob], *arguments
) -> DataFrame:
    return start_job(
        datasets.topic(data_dir).subscribe(spark),
        *arguments,
        new_scratch_path(spark, "stream"),
    ).finish()


def _load_stored_model(spark: SparkSession, data_dir: str) -> TierModel:
    return current_model(datasets.stored_clusters(spark, data_dir))


def stream_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete profiles of each 15-second batch independently."""
    return (
        _run_consumer(spark, data_dir)
        .read(COUNTRIES.unrounded)
        .drop("id", "processing_time")
    )


def stream_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster sizes, mean measures and silhouette score for each batch."""
    return (
        _run_consumer(spark, data_dir)
        .read(STATISTICS.unrounded)
        .select(
            "batch_id",
            "cluster",
            tier_label(F.col("cluster")).alias("label"),
            F.sum("num_countries")
            .over(Window.partitionBy("batch_id"))
            .alias("batch_countries"),
            "num_countries",
            "avg_co2_cluster",
            "avg_co2_per_capita_cluster",
            "avg_gdp_cluster",
            "silhouette_score",
        )
    )


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's input counts, eligible country count, and whether it was saved or why it was skipped."""
    status_df = _run_consumer(spark, data_dir).status()
    return status_df.drop(
        "country_rows_saved",
        "stats_rows_saved",
        "error",
        "fingerprint",
        "processing_time",
    )


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer between the two writes of a batch, resume it and return the stored results."""
    store, checkpoint_path = _create_store_and_checkpoint(spark)
    recovery.stop_and_resume(datasets.topic(data_dir), store, checkpoint_path)
    return recovery.join_countries_with_cluster_sizes(ResultHistory(store))


def stream_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the existing history, run the consumer and join the two reports it refreshes."""
    store, checkpoint_path = _create_store_and_checkpoint(spark)
    store.append(COUNTRIES.stored, datasets.stored_clusters(spark, data_dir), bulk=True)
    ResultHistory(store).publish_reports()
    start_consumer(datasets.topic(data_dir), store, checkpoint_path).finish()
    column_renames = {name: f"cluster_{name}" for name in MEASURE_MEANS}
    clusters_df = store.read_report("cluster_analysis").withColumnsRenamed(
        column_renames
    )
    history_row_count = (
        clusters_df.select(F.sum("country_count")).scalar().alias("history_rows")
    )
    return (
        store.read_report("top_emitters_by_cluster")
        .join(clusters_df, "cluster")
        .select("*", history_row_count)
    )


def live_trigger_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer with a 15-second trigger until its status table accounts for every message in the topic."""
    topic, (store, checkpoint_path) = datasets.topic(
        data_dir
    ), _create_store_and_checkpoint(spark)
    backlog_count = topic.backlog(spark).count()
    consumer = start_consumer(topic, store, checkpoint_path, interval=LIVE_INTERVAL)
    return consumer.stop_when(
        lambda status_df: (status_df.agg(F.sum("messages")).first()[0] or 0)
        >= backlog_count
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream and return the cleaned country rows."""
    return _run_stream_to_completion(spark, data_dir, ingest.start_ingest)


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dropped by the other jobs, with their rejection reasons."""
    return _run_stream_to_completion(spark, data_dir, ingest.start_quarantine).drop(
        "payload"
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the country rows in the stream."""
    return _run_stream_to_completion(spark, data_dir, ingest.start_drop_replays)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measures for each country and year, with corrections applied."""
    return _run_stream_to_completion(spark, data_dir, ingest.start_latest_values)


def stream_cumulative_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible country's cumulative profile over the entire stream."""
    return _run_stream_to_completion(spark, data_dir, running.start_cumulative_profiles)


def stream_cumulative_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiers from the latest refit on all data received."""
    return _run_stream_to_completion(
        spark, data_dir, running.start_cumulative_clustering
    )


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly CO2 totals and GDP coverage, with corrections replacing earlier values."""
    return _run_stream_to_completion(spark, data_dir, running.start_yearly_totals)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, invalid messages and lateness per 15-second tumbling window on send time."""
    return _run_stream_to_completion(spark, data_dir, monitoring.start_traffic_windows)


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each producer's messages into session windows."""
    return _run_stream_to_completion(
        spark, data_dir, monitoring.start_producer_sessions
    )


def stream_assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming country row to the tier of the nearest stored cluster centre."""
    return _run_stream_to_completion(
        spark, data_dir, scoring.start_assign_tiers, _load_stored_model(spark, data_dir)
    )


def stream_incremental_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored cluster centres with each batch."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        scoring.start_incremental_centres,
        _load_stored_model(spark, data_dir),
    )
