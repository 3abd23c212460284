"""Standard tables in a data directory, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.schemas import PANEL, STORED_CLUSTER_STATS, STORED_CLUSTERS
from carbon_strata.sources.topics import FolderTopic


def read_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the source table."""
    return spark.read.parquet(f"{data_dir}/emissions_wide.parquet")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven panel columns of the source table."""
    return spark.read.schema(PANEL).parquet(f"{data_dir}/emissions_wide.parquet")


def raw_csv_path(data_dir: str) -> str:
    """Return the path to the raw lines of the latest wide CSV delivery."""
    return f"{data_dir}/raw_csv_lines.parquet"


def reduced_csv_path(data_dir: str) -> str:
    """Return the path to the raw lines of the unpublished seven-column CSV extract."""
    return f"{data_dir}/reduced_csv_lines.parquet"


def topic(data_dir: str) -> FolderTopic:
    """Return the topic containing the panel messages."""
    return FolderTopic(f"{data_dir}/topic_messages.parquet")


def stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country cluster assignments written by previous runs."""
    return spark.read.schema(STORED_CLUSTERS).parquet(
        f"{data_dir}/stored_clusters.parquet"
    )


def stored_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cluster statistics written by previous runs."""
    return spark.read.schema(STORED_CLUSTER_STATS).parquet(
        f"{data_dir}/stored_cluster_stats.parquet"
    )
