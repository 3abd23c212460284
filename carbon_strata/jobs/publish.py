"""Publish panel rows as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.operators.messages import json_encode_rows
from carbon_strata.schemas import PANEL
from carbon_strata.sources.csv_files import quarantine_malformed, read_csv
from carbon_strata.sources.folders import exists
from carbon_strata.sources.topics import FolderTopic, Topic

PRODUCER = "carbon-strata"


def publish_rows(panel: DataFrame, topic: Topic, producer: str = PRODUCER) -> None:
    """Publish every row once, as a keyless JSON message."""
    topic.publish(json_encode_rows(panel), producer)


def publish_delivery(panel: DataFrame, topic: FolderTopic) -> bool:
    """Publish the rows unless the topic already contains the same delivery. Return whether they were published.

    A delivery is identified by a checksum (the sum of its payload hashes) embedded in the producer name.
    """
    spark = panel.sparkSession
    payloads = json_encode_rows(panel)
    checksum = (
        payloads.agg(F.sum(F.xxhash64("payload").cast("decimal(20,0)"))).first()[0] or 0
    )
    producer = f"{PRODUCER}/{int(checksum) % 2**64:016x}"
    if (
        exists(spark, topic.path)
        and not topic.backlog(spark).where(F.col("producer") == producer).isEmpty()
    ):
        return False
    topic.publish(payloads, producer)
    return True


def publish_csv(
    spark: SparkSession, input_path: str, topic: Topic, quarantine_path: str
) -> None:
    """Publish every record of CSV input, unfiltered.

    Malformed lines are quarantined first so that publishing is the last step. A failure after
    publishing could prompt a retry, which would send duplicate messages.
    """
    csv = read_csv(spark, input_path)
    records = csv.records(PANEL)
    quarantine_malformed(csv.malformed(), quarantine_path)
    publish_rows(records, topic)
