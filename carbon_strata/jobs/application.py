"""End-to-end pipeline for raw CSV input: extract, publish, consume, cluster, store and report."""

from pyspark.sql import SparkSession

from carbon_strata.jobs.analysis import DEFAULT_ANALYSIS, AnalysisSettings
from carbon_strata.jobs.extract import extract_panel
from carbon_strata.jobs.publish import publish_delivery
from carbon_strata.sources.results import ResultHistory
from carbon_strata.sources.stores import FolderStore, Store
from carbon_strata.sources.topics import FolderTopic
from carbon_strata.streaming.consumer import start_consumer


def run_application(
    spark: SparkSession,
    input_path: str,
    work_path: str,
    store: Store | None = None,
    settings: AnalysisSettings = DEFAULT_ANALYSIS,
) -> ResultHistory:
    """Run the full pipeline on a wide CSV delivery and register SQL views over the results.

    The extract, topic and checkpoint are written under ``work_path``, as are the results unless a
    ``store`` is given. Messages published together share an arrival time, so the delivery forms one batch.
    Reruns are idempotent: running the same delivery again, e.g. after a crash, completes the remaining work.
    """
    store = store or FolderStore(spark, f"{work_path}/results")
    topic = FolderTopic(f"{work_path}/topic")
    extraction = extract_panel(spark, input_path, f"{work_path}/panel")
    publish_delivery(extraction.output.read(), topic)
    start_consumer(topic, store, f"{work_path}/checkpoint", settings).finish()
    history = ResultHistory(store)
    history.register_views()
    return history
