"""Ingest CSV deliveries into the panel and topic. Output goes to a new directory under the shared scratch path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.functions.labels import tier_label
from carbon_strata.jobs import delivery, extract
from carbon_strata.jobs.application import run_application
from carbon_strata.jobs.publish import publish_csv
from carbon_strata.operators.features import FEATURES
from carbon_strata.operators.messages import json_decode_rows
from carbon_strata.schemas import COUNTRY_KEY, PANEL_COLUMNS
from carbon_strata.session import new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.results import COUNTRIES
from carbon_strata.sources.topics import FolderTopic


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw wide CSV with schema inference, and return each column's inferred type."""
    return extract.load_csv(
        spark, datasets.raw_csv_path(data_dir), new_scratch_path(spark, "csv-scan")
    ).columns


def extract_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract country rows from 1950's predecessor range, 1900 to 2022, to a seven-column CSV and read it back."""
    return extract.extract_panel(
        spark, datasets.raw_csv_path(data_dir), new_scratch_path(spark, "extract")
    ).output.read()


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction and return its input and output metrics."""
    return extract.extract_panel(
        spark, datasets.raw_csv_path(data_dir), new_scratch_path(spark, "extract")
    ).summary()


def extract_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every line of the raw CSV as extracted or excluded, with the exclusion reason."""
    return extract.audit_lines(
        spark, datasets.raw_csv_path(data_dir), new_scratch_path(spark, "quarantine")
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reduced CSV to a new topic, and return each payload with its decoded values."""
    output_dir = new_scratch_path(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    publish_csv(
        spark, datasets.reduced_csv_path(data_dir), topic, f"{output_dir}/quarantine"
    )
    return json_decode_rows(topic.backlog(spark)).select(
        F.col("payload").cast("string"), *PANEL_COLUMNS
    )


def delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer delivery into the stored panel, and return the merge outcome for each country-year."""
    output_dir = new_scratch_path(spark, "delivery")
    table = delivery.panel_table(spark, f"{output_dir}/panel")
    delivery.load_base(table, datasets.panel(spark, data_dir))
    delivery.merge_delivery(
        spark, table, datasets.raw_csv_path(data_dir), f"{output_dir}/quarantine"
    )
    return table.read()


def csv_to_tiers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw CSV, and return each country's tier."""
    history = run_application(
        spark, datasets.raw_csv_path(data_dir), new_scratch_path(spark, "application")
    )
    return history.read(COUNTRIES.unrounded).select(
        *COUNTRY_KEY,
        *FEATURES,
        "data_points",
        "cluster",
        tier_label(F.col("cluster")).alias("label"),
    )
