"""Individual pipeline steps from the source table to the stored tiers, run in isolation to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.jobs.analysis import cluster_backlog
from carbon_strata.jobs.publish import publish_rows
from carbon_strata.operators import (
    cleaning,
    features,
    history,
    messages,
    missingness,
    profiles,
    tiers,
)
from carbon_strata.schemas import COUNTRY_KEY, PANEL_COLUMNS
from carbon_strata.session import new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.csv_files import write_csv
from carbon_strata.sources.results import STATISTICS, ResultHistory
from carbon_strata.sources.stores import FolderStore
from carbon_strata.sources.topics import FolderTopic
from carbon_strata.streaming.sinks import append_to_table


def _load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.json_decode_rows(datasets.topic(data_dir).backlog(spark)).select(
        "message_id", *PANEL_COLUMNS
    )


def _load_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.filter_complete_profiles(
        profiles.profile_panel(datasets.panel(spark, data_dir))
    )


def select_panel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven panel columns from the wide table."""
    return cleaning.select_panel_columns(datasets.read_wide_table(spark, data_dir))


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to the years 1900 through 2022."""
    return cleaning.filter_year_range(datasets.panel(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop panel rows with any missing value."""
    return cleaning.drop_incomplete_rows(datasets.panel(spark, data_dir))


def year_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum year in the panel."""
    return missingness.year_extent(datasets.panel(spark, data_dir))


def year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign panel rows to ten-year bins."""
    return missingness.with_year_bin(
        datasets.panel(spark, data_dir).select(*COUNTRY_KEY, "year")
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full panel to CSV and read it back."""
    return write_csv(
        datasets.panel(spark, data_dir), new_scratch_path(spark, "panel")
    ).read()


def json_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each panel row to a JSON payload."""
    return messages.json_encode_rows(datasets.panel(spark, data_dir))


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full panel to a new topic, then read back and decode the messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_rows(datasets.panel(spark, data_dir), topic)
    return messages.json_decode_rows(topic.backlog(spark)).select(*PANEL_COLUMNS)


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the beginning and return each message's metadata and payload size."""
    stream_df = (
        datasets.topic(data_dir)
        .subscribe(spark)
        .withColumn("payload_bytes", messages.payload_bytes())
    )
    return append_to_table(
        stream_df.drop("payload"), new_scratch_path(spark, "stream"), None
    ).finish()


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep decoded messages with a non-null country and year."""
    return cleaning.require_keys(_load_decoded_messages(spark, data_dir))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN measures with null in the decoded messages."""
    return cleaning.nan_to_null(_load_decoded_messages(spark, data_dir))


def drop_aggregate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop decoded messages without an ISO country code."""
    return cleaning.drop_aggregate_entities(_load_decoded_messages(spark, data_dir))


def filter_eligible_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build country profiles from the topic and keep those with enough messages and non-null CO2 averages."""
    messages_df = messages.country_messages(datasets.topic(data_dir).backlog(spark))
    return profiles.filter_eligible_countries(profiles.country_profiles(messages_df))


def recent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mean CO2 since 1900 and since 2010."""
    return profiles.profile_panel(datasets.panel(spark, data_dir)).select(
        *COUNTRY_KEY, "avg_co2", "avg_co2_recent"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete profile's unscaled feature vector and explode it to one row per feature."""
    vectors_df = features.assemble_features(_load_complete_profiles(spark, data_dir))
    feature_map = F.map_from_arrays(F.lit(list(features.FEATURES)), "features")
    return vectors_df.select(
        *COUNTRY_KEY, F.explode(feature_map).alias("feature", "value")
    )


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete profile with its K-means cluster and scaled distance to the cluster centre."""
    return tiers.kmeans_cluster(_load_complete_profiles(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, size and mean CO2 of each tier in the panel."""
    return history.cluster_overview(kmeans_cluster(spark, data_dir))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean measures of each tier in the panel."""
    return history.cluster_stats(kmeans_cluster(spark, data_dir))


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the topic's backlog and return the stored statistics with their batch ID and silhouette score."""
    store = FolderStore(spark, new_scratch_path(spark, "results"))
    cluster_backlog(datasets.topic(data_dir), store)
    return ResultHistory(store).read(STATISTICS.stored).drop("id", "processing_time")
