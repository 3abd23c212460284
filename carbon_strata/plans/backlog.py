"""Batch queries over the topic's full backlog."""

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.jobs import analysis
from carbon_strata.operators import conform, messages, topic_audit
from carbon_strata.operators.profiles import PROFILE_COLUMNS
from carbon_strata.schemas import PANEL_COLUMNS
from carbon_strata.session import new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.results import DIGEST, PROFILES
from carbon_strata.sources.stores import FolderStore


def json_decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message; malformed messages yield null in all seven panel columns."""
    return messages.json_decode_rows(datasets.topic(data_dir).backlog(spark)).select(
        "message_id", *PANEL_COLUMNS
    )


def cluster_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the backlog as one batch, store the results, and return each complete profile with its cluster."""
    return analysis.cluster_backlog(
        datasets.topic(data_dir), FolderStore(spark, new_scratch_path(spark, "results"))
    )


def cluster_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the backlog as one batch, store the results, and return each cluster's size, centre and top emitters."""
    store = FolderStore(spark, new_scratch_path(spark, "results"))
    analysis.cluster_backlog(datasets.topic(data_dir), store)
    return store.read(DIGEST)


def result_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store eligible profiles and return them in the storage schema, with a reject reason for quarantined rows."""
    store = FolderStore(spark, new_scratch_path(spark, "profiles"))
    analysis.store_profiles(datasets.topic(data_dir), store)
    rejected = conform.result_schema_conform(
        store.read(PROFILES.quarantine), PROFILES.stored.schema
    )
    all_profiles = store.read(PROFILES.stored).unionByName(
        rejected, allowMissingColumns=True
    )
    return all_profiles.select(*PROFILE_COLUMNS, "reject_reason")


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered years, missing years and duplicate deliveries per country."""
    return topic_audit.topic_delivery_audit(
        datasets.panel(spark, data_dir), datasets.topic(data_dir).backlog(spark)
    )


def batch_split_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how batch boundaries bias each country's mean CO2 and how many messages they exclude from profiles."""
    return topic_audit.batch_split_bias(datasets.topic(data_dir).backlog(spark))


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct countries; cumulative counts plateau once only replays arrive."""
    return topic_audit.approx_distinct_countries(
        datasets.topic(data_dir).backlog(spark)
    )


def approx_frequent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country names that each account for at least 0.1% of messages with a country and year."""
    return topic_audit.find_frequent_countries(datasets.topic(data_dir).backlog(spark))
