"""Batch analysis of messages: build country profiles, cluster them into tiers and store the results."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.missing import is_country_code
from carbon_strata.functions.periods import utc_now
from carbon_strata.operators.centres import TierModel, assign_by_group
from carbon_strata.operators.cleaning import nan_to_null
from carbon_strata.operators.features import FEATURES, fit_scales_by_group
from carbon_strata.operators.history import cluster_digest, cluster_stats
from carbon_strata.operators.kmeans import (
    DEFAULT_KMEANS,
    KMeansSettings,
    fit_tiers_by_group,
)
from carbon_strata.operators.messages import country_messages, json_decode_rows
from carbon_strata.operators.profiles import (
    DEFAULT_RULES,
    ProfileRules,
    filter_complete_profiles,
    country_profiles,
    filter_eligible_countries,
    compute_partial_aggregates,
    merge_partial_aggregates,
)
from carbon_strata.operators.silhouette import compute_fitted_silhouettes
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.session import materialize, run_concurrently, create_local_df
from carbon_strata.sources.results import (
    COUNTRIES,
    DIGEST,
    FAILED,
    PROFILES,
    SAVED,
    STATISTICS,
    BatchStatus,
    IncrementalReports,
    ResultHistory,
    write_results,
)
from carbon_strata.sources.stores import Store
from carbon_strata.sources.topics import Topic

log = logging.getLogger(__name__)

_TOTALS_GROUPS = ("batch_id", "has_keys")
_CANCELLED = "SPARK_JOB_CANCELLED"
_INTERRUPTIONS = (
    "java.lang.InterruptedException",
    "java.io.InterruptedIOException",
    "java.nio.channels.ClosedByInterruptException",
)
_CLUSTER_LINE = (
    "batch %(batch_id)d, %(label)s emitters: %(countries)d countries, "
    "mean CO2 %(centre_co2).2f Mt, led by %(top_countries)s"
)


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings for profiling, clustering and handling failed batches."""

    rules: ProfileRules = DEFAULT_RULES
    features: tuple[str, ...] = FEATURES
    kmeans: KMeansSettings = DEFAULT_KMEANS
    skip_failed_batches: bool = False


DEFAULT_ANALYSIS = AnalysisSettings()


class JobStopped(Exception):
    """Raised to abort a job as if its process had died, without marking the batch as failed or skipping it."""


def _is_stop_request(error: Exception) -> bool:
    """Check whether an error is a stop request. Skipping the batch in that case would lose it permanently."""
    if isinstance(error, PySparkException) and error.getCondition() == _CANCELLED:
        return True
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        exc_type = cause.getClass().getName()
        if (
            exc_type in _INTERRUPTIONS
            or exc_type == "org.apache.spark.SparkException"
            and cause.getCondition() == _CANCELLED
        ):
            return True
        cause = cause.getCause()
    return isinstance(error, JobStopped)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def message_totals(
    messages: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Reduce messages with a ``batch_id`` to the mergeable partial aggregates that the analysis needs.

    Non-country messages are counted under a null country, grouped by whether their keys are present.
    """
    has_keys = F.col("country").isNotNull() & F.col("year").isNotNull()
    is_country = has_keys & is_country_code(F.col("iso_code"))
    country_key_cols = {name: F.when(is_country, F.col(name)) for name in COUNTRY_KEY}
    decoded_df = nan_to_null(json_decode_rows(messages)).withColumns(
        {"has_keys": has_keys, **country_key_cols}
    )
    return compute_partial_aggregates(
        decoded_df,
        _TOTALS_GROUPS,
        rules,
        fingerprint=F.bit_xor(F.xxhash64("message_id", "payload")),
    )


def _store_cluster_summary(store: Store, tiers_df: DataFrame) -> None:
    """Store and log a short summary of each cluster."""
    summary_rows = sorted(cluster_digest(tiers_df).collect())
    store.append(
        DIGEST,
        create_local_df(
            store.spark, [row.asDict() for row in summary_rows], DIGEST.schema
        ),
    )
    for _, cluster_rows in groupby(
        summary_rows, lambda row: (row.batch_id, row.cluster)
    ):
        top_rows = list(cluster_rows)
        log.info(
            _CLUSTER_LINE,
            {
                **top_rows[0].asDict(),
                "top_countries": [row.country for row in top_rows],
            },
        )


class BatchAnalysis:
    """Clusters each batch from a ``source`` independently. Batches submitted together share scans and writes."""

    def __init__(
        self,
        history: ResultHistory,
        source: str,
        settings: AnalysisSettings = DEFAULT_ANALYSIS,
    ):
        self.history = history
        self.source = source
        self.settings = settings
        self._reports = IncrementalReports(history.store)

    def run(
        self,
        totals_df: DataFrame,
        otherwise: Sequence[BatchStatus] = (),
        redo: bool = False,
    ) -> list[BatchStatus]:
        """Analyse the pending batches in the output of :func:`message_totals` and refresh the reports.

        If there are no messages, record the ``otherwise`` batches. Set ``redo`` to reprocess completed batches.
        """
        start_time = time.monotonic()
        profiles_df = materialize(
            merge_partial_aggregates(
                totals_df, _TOTALS_GROUPS, fingerprint=F.bit_xor("fingerprint")
            )
        )
        pending, started_ids = self.history.sort_out(
            self._count_steps(profiles_df) or otherwise, self.source, redo
        )
        self.history.claim(
            [batch.batch_id for batch in pending if batch.batch_id not in started_ids],
            self.source,
        )
        features_df = filter_complete_profiles(
            profiles_df.where(F.col("country").isNotNull()), self.settings.rules
        )
        statuses = (
            self._attempt(features_df, pending, sorted(started_ids), start_time)
            if pending
            else []
        )
        self._reports.refresh(
            None
            if started_ids
            else [batch.batch_id for batch in statuses if batch.status == SAVED]
        )
        return statuses

    def _count_steps(self, profiles_df: DataFrame) -> list[BatchStatus]:
        is_country = F.col("country").isNotNull()
        rules = self.settings.rules
        counts_df = profiles_df.groupBy("batch_id").agg(
            F.sum("data_points").alias("messages"),
            F.sum(F.when(F.col("has_keys"), F.col("data_points")).otherwise(0)).alias(
                "input_rows"
            ),
            F.sum(F.when(is_country, F.col("data_points")).otherwise(0)).alias(
                "country_rows"
            ),
            F.count_if(is_country & rules.is_eligible()).alias("eligible"),
            F.count_if(is_country & rules.is_complete()).alias("complete"),
            F.bit_xor("fingerprint").alias("fingerprint"),
        )
        return [BatchStatus(**row.asDict()) for row in sorted(counts_df.collect())]

    def _attempt(
        self,
        features_df: DataFrame,
        batches: Sequence[BatchStatus],
        started_ids: Sequence[int],
        start_time: float,
    ) -> list[BatchStatus]:
        """Process the batches and record their statuses. On error, retry each one to isolate the failing batch."""
        processing_time = utc_now()
        try:
            statuses = self._cluster_and_store(
                features_df, batches, started_ids, processing_time
            )
        except Exception as error:
            if _is_stop_request(error):
                raise
            self.history.reopen([batch.batch_id for batch in batches])
            if len(batches) > 1:
                return [
                    status
                    for batch in batches
                    for status in self._attempt(
                        features_df, [batch], [], time.monotonic()
                    )
                ]
            log.exception("batch %d failed", batches[0].batch_id)
            failed = self._mark(
                [replace(batches[0], status=FAILED, error=_format_error(error))],
                utc_now(),
                start_time,
            )
            if self.settings.skip_failed_batches:
                return failed
            raise
        return self._mark(statuses, processing_time, start_time)

    def _cluster_and_store(
        self,
        features_df: DataFrame,
        batches: Sequence[BatchStatus],
        started_ids: Sequence[int],
        processing_time: datetime,
    ) -> list[BatchStatus]:
        models = self._fit(
            features_df,
            [batch.batch_id for batch in batches if not self._skip_reason(batch)],
        )
        self.history.reopen(started_ids)
        skipped = [
            replace(batch, status=self._skip_reason(batch) or "one_cluster")
            for batch in batches
            if batch.batch_id not in models
        ]
        if not models:
            return skipped
        tiers_df = materialize(assign_by_group(features_df, "batch_id", models))
        batch_models = {
            batch: models[batch.batch_id]
            for batch in batches
            if batch.batch_id in models
        }
        return skipped + self._store(tiers_df, batch_models, processing_time)

    def _fit(
        self, features_df: DataFrame, batch_ids: list[int]
    ) -> dict[int, TierModel]:
        """Fit a model per batch, omitting batches with constant features or only one cluster."""
        scales = fit_scales_by_group(
            features_df.where(F.col("batch_id").isin(batch_ids)),
            "batch_id",
            self.settings.features,
        )
        nonzero_scales = {
            batch_id: scale for batch_id, scale in scales.items() if any(scale.factors)
        }
        models = fit_tiers_by_group(
            features_df, "batch_id", nonzero_scales, self.settings.kmeans
        )
        return {
            batch_id: model
            for batch_id, model in models.items()
            if len(model.centres) > 1
        }

    def _store(
        self,
        tiers_df: DataFrame,
        batch_models: dict[BatchStatus, TierModel],
        processing_time: datetime,
    ) -> list[BatchStatus]:
        """Write the country rows and compute cluster metrics concurrently, then write the statistics."""
        store = self.history.store
        scales = {batch.batch_id: model.scale for batch, model in batch_models.items()}
        country_row_counts, cluster_rows, scores, _ = run_concurrently(
            store.spark,
            [
                lambda: write_results(store, COUNTRIES, tiers_df, processing_time),
                lambda: cluster_stats(tiers_df, ["batch_id"]).collect(),
                lambda: compute_fitted_silhouettes(tiers_df, "batch_id", scales),
                lambda: _store_cluster_summary(store, tiers_df),
            ],
        )
        stats_rows = [
            {**row.asDict(), "silhouette_score": scores[row.batch_id]}
            for row in cluster_rows
        ]
        stats_df = create_local_df(
            store.spark, stats_rows, STATISTICS.unrounded.schema
        ).coalesce(1)
        stats_row_counts = write_results(store, STATISTICS, stats_df, processing_time)
        return [
            replace(
                batch,
                status=SAVED,
                clustered=batch.complete,
                silhouette_score=scores[batch.batch_id],
                country_rows_saved=country_row_counts.get(batch.batch_id, 0),
                stats_rows_saved=stats_row_counts.get(batch.batch_id, 0),
            )
            for batch in batch_models
        ]

    def _skip_reason(self, batch: BatchStatus) -> str | None:
        k = self.settings.kmeans.k
        reasons = {
            "no_data": batch.input_rows == 0,
            "no_country_rows": batch.country_rows == 0,
            "too_few_eligible": batch.eligible < k,
            "too_few_complete": batch.complete < k,
        }
        return next((reason for reason, applies in reasons.items() if applies), None)

    def _mark(
        self,
        statuses: Sequence[BatchStatus],
        processing_time: datetime,
        start_time: float,
    ) -> list[BatchStatus]:
        timed_statuses = [
            replace(status, elapsed_seconds=time.monotonic() - start_time)
            for status in statuses
        ]
        self.history.mark(timed_statuses, processing_time)
        for status in timed_statuses:
            log.info("%s", status)
        return timed_statuses


def cluster_backlog(
    topic: Topic,
    store: Store,
    settings: AnalysisSettings = DEFAULT_ANALYSIS,
    batch_id: int = 0,
) -> DataFrame:
    """Analyse a topic's entire backlog as one batch and return its unrounded country rows.

    Rerunning with more messages or different settings overwrites that batch. Each topic needs its own ``batch_id``.
    """
    history = ResultHistory(store)
    messages = topic.backlog(store.spark).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )
    analysis = BatchAnalysis(
        history, f"the backlog of {topic.address(store.spark)}", settings
    )
    analysis.run(
        message_totals(messages, settings.rules),
        otherwise=[BatchStatus(batch_id)],
        redo=True,
    )
    return history.read(COUNTRIES.unrounded, batch_id).drop("id", "processing_time")


def store_profiles(
    topic: Topic, store: Store, rules: ProfileRules = DEFAULT_RULES, batch_id: int = 0
) -> None:
    """Append eligible profiles from a topic's backlog, quarantining rows that do not fit the storage schema."""
    profiles_df = country_profiles(
        country_messages(topic.backlog(store.spark)), rules=rules
    )
    eligible_df = filter_eligible_countries(profiles_df, rules).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )
    write_results(store, PROFILES, materialize(eligible_df), utc_now())
