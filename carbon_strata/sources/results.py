"""Idempotent storage of clustering results, tolerant of replays and partial writes.

Each batch is stored once, so readers need not deduplicate. A batch is claimed for its source before any
data is written, and its status row is written last. A previously claimed batch is removed from all tables
before it is rewritten, so retrying an interrupted write does not create duplicates.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from carbon_strata.functions.periods import timestamp_literal
from carbon_strata.operators.conform import reject_reason
from carbon_strata.operators.history import (
    merge_totals,
    analysis_from_totals,
    cluster_totals,
    top_emitters_per_cluster,
    register_views,
    top_emitters_by_cluster,
)
from carbon_strata.schemas import (
    COUNTRY_KEY,
    STORED_CLUSTER_STATS,
    STORED_CLUSTERS,
    STORED_TEXT_LENGTHS,
    WRITE_KEY,
    build_schema,
)
from carbon_strata.session import run_concurrently, create_local_df
from carbon_strata.sources.stores import Store, TableSpec

FAILED = "failed"
SAVED = "saved"


def _computed_type(field: StructField) -> DataType:
    if field.name in ("data_points", "num_countries"):
        return LongType()
    return DoubleType() if isinstance(field.dataType, DecimalType) else field.dataType


@dataclass(frozen=True)
class ResultTables:
    """The target tables for one result type.

    Rows that conform to the storage schema go to ``stored``; the rest go to ``quarantine`` with
    a reject reason. ``unrounded`` holds all rows at their original precision.
    """

    stored: TableSpec
    quarantine: TableSpec
    unrounded: TableSpec

    @classmethod
    def named(
        cls, name: str, schema: StructType, key: tuple[str, ...]
    ) -> "ResultTables":
        """Build the three table specs from a base name and storage schema."""
        computed_types = {field.name: _computed_type(field) for field in schema}
        text_lengths = {
            column: length
            for column, length in STORED_TEXT_LENGTHS.items()
            if column in schema.names
        }
        return cls(
            TableSpec(name, schema, key, text_lengths),
            TableSpec(
                f"{name}_quarantine",
                build_schema(**computed_types, reject_reason=StringType()),
                key,
            ),
            TableSpec(f"{name}_unrounded", build_schema(**computed_types), key),
        )

    @property
    def all(self) -> tuple[TableSpec, ...]:
        """The stored, quarantine and unrounded table specs."""
        return self.stored, self.quarantine, self.unrounded


COUNTRIES = ResultTables.named("co2_clusters", STORED_CLUSTERS, COUNTRY_KEY)
STATISTICS = ResultTables.named("cluster_stats", STORED_CLUSTER_STATS, ("cluster",))
PROFILES = ResultTables.named(
    "country_profiles",
    StructType([c for c in STORED_CLUSTERS if c.name != "cluster"]),
    COUNTRY_KEY,
)

STATUS = TableSpec(
    "batch_status",
    build_schema(
        batch_id=LongType(),
        messages=LongType(),
        input_rows=LongType(),
        country_rows=LongType(),
        eligible=LongType(),
        complete=LongType(),
        status=StringType(),
        clustered=LongType(),
        silhouette_score=DoubleType(),
        elapsed_seconds=DoubleType(),
        country_rows_saved=LongType(),
        stats_rows_saved=LongType(),
        error=StringType(),
        fingerprint=LongType(),
        processing_time=TimestampNTZType(),
    ),
    text_lengths={"status": 20},
)

CLAIMS = TableSpec(
    "batch_claims", build_schema(batch_id=LongType(), source=StringType())
)

DIGEST = TableSpec(
    "cluster_digest",
    build_schema(
        batch_id=LongType(),
        cluster=IntegerType(),
        label=StringType(),
        countries=LongType(),
        batch_countries=LongType(),
        centre_co2=DoubleType(),
        centre_co2_per_capita=DoubleType(),
        centre_population=DoubleType(),
        place=IntegerType(),
        country=StringType(),
        iso_code=StringType(),
        avg_co2=DoubleType(),
        avg_co2_per_capita=DoubleType(),
        avg_gdp=DoubleType(),
    ),
)


class BatchConflict(Exception):
    """Raised when writing a batch would overwrite results computed from different messages."""


@dataclass(frozen=True)
class BatchStatus:
    """A batch's outcome and its message, row and profile counts at each step.

    ``fingerprint`` is an order-independent hash of the batch's message IDs and payloads.
    """

    batch_id: int
    messages: int = 0
    input_rows: int = 0
    country_rows: int = 0
    eligible: int = 0
    complete: int = 0
    status: str | None = None
    clustered: int = 0
    silhouette_score: float | None = None
    elapsed_seconds: float | None = None
    country_rows_saved: int = 0
    stats_rows_saved: int = 0
    error: str | None = None
    fingerprint: int = 0


def write_results(
    store: Store, tables: ResultTables, df: DataFrame, processing_time: datetime
) -> dict[int, int]:
    """Validate, timestamp and append result rows; return the count written to the stored table per batch.

    ``df`` is read several times, so it should be materialized. Each row's ``id`` is a hash of its
    write key and table key, because sequential IDs would require central coordination.
    """
    annotated_df = df.withColumn(
        "processing_time", timestamp_literal(processing_time)
    ).withColumns(
        {
            "id": F.xxhash64(*WRITE_KEY, *tables.stored.key),
            "reject_reason": reject_reason(df, tables.stored.schema),
        }
    )
    is_valid = F.col("reject_reason").isNull()

    def count_and_quarantine() -> dict[int, int]:
        counts = (
            annotated_df.groupBy("batch_id")
            .agg(F.count_if(is_valid), F.count_if(~is_valid))
            .collect()
        )
        if any(rejected_count for _, _, rejected_count in counts):
            store.append(tables.quarantine, annotated_df.where(~is_valid))
        return {batch_id: saved_count for batch_id, saved_count, _ in counts}

    saved_per_batch, *_ = run_concurrently(
        store.spark,
        [
            count_and_quarantine,
            lambda: store.append(tables.stored, annotated_df.where(is_valid)),
            lambda: store.append(tables.unrounded, annotated_df),
        ],
    )
    return saved_per_batch


@dataclass(frozen=True)
class ResultHistory:
    """The batches in a store, whether processed by this pipeline or appended externally."""

    store: Store

    def sort_out(
        self, batches: Sequence[BatchStatus], source: str, reprocess: bool = False
    ) -> tuple[list[BatchStatus], set[int]]:
        """Return the batches that need to be written, and the IDs among them that are already claimed.

        A batch is skipped if the same messages were already processed successfully, unless ``reprocess`` is set.
        The owning source may also rewrite a batch if it has more messages, or if the previous write was
        interrupted or failed. Any other overwrite raises :class:`BatchConflict`.
        """
        batch_ids = [batch.batch_id for batch in batches]
        owners = dict(self.store.read(CLAIMS, batch_ids).collect())
        status_by_id = {
            status.batch_id: status
            for status in self.store.read(STATUS, list(owners)).collect()
        }
        unclaimed_ids = [batch_id for batch_id in batch_ids if batch_id not in owners]
        if (
            external_row := self.store.read(COUNTRIES.stored, unclaimed_ids)
            .select("batch_id")
            .first()
        ):
            raise BatchConflict(
                f"batch {external_row.batch_id} holds rows that were appended from elsewhere"
            )
        pending_batches = []
        for batch in batches:
            previous = status_by_id.get(batch.batch_id)
            owner = owners.get(batch.batch_id, source)
            same_messages = previous and (previous.messages, previous.fingerprint) == (
                batch.messages,
                batch.fingerprint,
            )
            if same_messages and previous.status != FAILED and not reprocess:
                continue
            if (
                owner != source
                or previous
                and not same_messages
                and batch.messages <= previous.messages
            ):
                raise BatchConflict(
                    f"batch {batch.batch_id} holds the results of other messages, from {owner}"
                )
            pending_batches.append(batch)
        return pending_batches, {batch.batch_id for batch in pending_batches} & set(
            owners
        )

    def claim(self, batch_ids: Sequence[int], source: str) -> None:
        """Record ``source`` as the owner of these batches. Call before writing any of their data."""
        if batch_ids:
            claims = [
                {"batch_id": batch_id, "source": source} for batch_id in batch_ids
            ]
            self.store.append(
                CLAIMS, create_local_df(self.store.spark, claims, CLAIMS.schema)
            )

    def reopen(self, batch_ids: Sequence[int]) -> None:
        """Remove any existing results for these batches, starting with their status rows."""
        self.store.retire_batches(
            [STATUS, DIGEST, *COUNTRIES.all, *STATISTICS.all], batch_ids
        )

    def mark(self, statuses: Sequence[BatchStatus], processing_time: datetime) -> None:
        """Record the final status of each batch. Call after all other tables have been written."""
        rows = [
            {**asdict(status), "processing_time": processing_time}
            for status in statuses
        ]
        self.store.append(
            STATUS, create_local_df(self.store.spark, rows, STATUS.schema)
        )

    def status(self) -> DataFrame:
        """Return the status row of every finished batch."""
        return self.store.read(STATUS)

    def read(self, table: TableSpec, batch_id: int | None = None) -> DataFrame:
        """Read a result table, optionally filtered to one batch."""
        return self.store.read(table, None if batch_id is None else [batch_id])

    def publish_reports(self) -> None:
        """Rebuild both reports from a full scan of the history and write them to the store."""
        IncrementalReports(self.store).refresh()

    def register_views(self) -> None:
        """Register the current table snapshots and both reports as temporary SQL views."""
        for table in (COUNTRIES.stored, STATISTICS.stored, DIGEST, STATUS):
            self.read(table).createOrReplaceTempView(table.name)
        register_views(self.store.spark.table(COUNTRIES.stored.name))


class IncrementalReports:
    """Maintains both reports in a store incrementally, reading only new batches. Assumes a single writer.

    Caches each cluster's exact totals and top emitters, from which both reports are derived.
    """

    def __init__(self, store: Store):
        self.store = store
        self._known: list[DataFrame] | None = None

    def refresh(self, new_batch_ids: Sequence[int] | None = None) -> None:
        """Publish the reports. After the first call, only ``new_batch_ids`` are read, if provided."""
        spark = self.store.spark
        is_incremental = self._known is not None and new_batch_ids is not None
        if is_incremental and not new_batch_ids:
            return
        df = self.store.read(
            COUNTRIES.stored, new_batch_ids if is_incremental else None
        )
        totals_df = cluster_totals(df)
        if is_incremental:
            totals_df = merge_totals(self._known[0], totals_df)
            df = df.union(self._known[1])

        def to_local_df(summary_df: DataFrame) -> DataFrame:
            return spark.createDataFrame(
                summary_df.toArrow(), summary_df.schema
            ).coalesce(1)

        actions = [
            partial(to_local_df, totals_df),
            partial(to_local_df, top_emitters_per_cluster(df).drop("place")),
        ]
        totals_df, top_emitters_df = self._known = run_concurrently(spark, actions)
        reports = {
            "cluster_analysis": analysis_from_totals(totals_df),
            "top_emitters_by_cluster": top_emitters_by_cluster(top_emitters_df),
        }
        run_concurrently(
            spark,
            [partial(self.store.publish_report, *report) for report in reports.items()],
        )
