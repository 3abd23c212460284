"""Storage backends for batch result tables: Parquet folders and JDBC databases."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbon_strata.session import materialize, create_local_df
from carbon_strata.sources.folders import (
    SUPERSEDED_DIR,
    OutputFolder,
    list_entry_names,
    exists,
    archive_and_replace,
)

log = logging.getLogger(__name__)

BULK_PARTITION_WIDTH = 256
_PARTITION_COLUMN = "batch_range"
_BATCHES_PER_DELETE = 1_000
# Spark error conditions raised when a table already exists.
_TABLE_EXISTS_ERRORS = ("TABLE_OR_VIEW_ALREADY_EXISTS", "_LEGACY_ERROR_TEMP_1288")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, unique key within a batch, and VARCHAR column lengths."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    text_lengths: Mapping[str, int] = field(default_factory=dict)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        return df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            ]
        )


class Store(Protocol):
    """Storage interface for result tables. Tables are created on first use."""

    spark: SparkSession

    def append(self, table: TableSpec, df: DataFrame, bulk: bool = False) -> int:
        """Append rows and return the number written. Set ``bulk`` when the rows span many batches."""

    def read(
        self, table: TableSpec, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or a small set of batches without scanning the others."""

    def retire_batches(
        self, tables: Sequence[TableSpec], batch_ids: Sequence[int]
    ) -> None:
        """Remove the given batches from each table, in table order, so they can be rewritten."""

    def retire_in_bulk(self, table: TableSpec, batches_df: DataFrame) -> None:
        """Remove every ``batch_id`` in ``batches_df`` from the table. ``batches_df`` must not depend on the table's rows."""

    def publish_report(self, name: str, df: DataFrame) -> None:
        """Overwrite a small report table used by dashboards."""

    def read_report(self, name: str) -> DataFrame:
        """Read the latest published version of a report."""


@dataclass
class FolderStore:
    """Store each table as a plain Parquet folder under ``path``.

    Tables are partitioned by ``batch_range``, an inclusive range of batch ids. Regular appends use one batch
    per partition. Bulk appends use ``BULK_PARTITION_WIDTH`` to avoid a small file per batch in a long history.
    """

    spark: SparkSession
    path: str
    _reports: dict[str, OutputFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def append(self, table: TableSpec, df: DataFrame, bulk: bool = False) -> int:
        """Append Parquet files. Small partitions get one file; large ones are split across tasks, one file each."""
        return _write_range_partitions(
            table.typed(df),
            f"{self.path}/{table.name}",
            BULK_PARTITION_WIDTH if bulk else 1,
        )

    def read(
        self, table: TableSpec, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, treating a missing folder as empty. With ``batch_ids``, prune partitions before listing files."""
        if batch_ids is None:
            return self._scan(
                table, [""] if exists(self.spark, f"{self.path}/{table.name}") else []
            ).drop(_PARTITION_COLUMN)
        ranges = [
            *self._ranges(table, batch_ids, 1),
            *self._ranges(table, batch_ids, BULK_PARTITION_WIDTH),
        ]
        df = self._scan(
            table, [f"{_PARTITION_COLUMN}={label}" for label in ranges]
        ).where(F.col(_PARTITION_COLUMN).isin(ranges))
        return _filter_by_batch_ids(df, batch_ids).drop(_PARTITION_COLUMN)

    def retire_batches(
        self, tables: Sequence[TableSpec], batch_ids: Sequence[int]
    ) -> None:
        """Archive the batches' partitions under ``_superseded``, next to the tables, instead of deleting them.

        Bulk partitions shared with other batches are rewritten without the removed batches.
        """
        archive_path = self._new_archive()
        for table in tables if batch_ids else ():
            single_dirs, bulk_dirs = (
                [
                    f"{_PARTITION_COLUMN}={label}"
                    for label in self._ranges(table, batch_ids, n)
                ]
                for n in (1, BULK_PARTITION_WIDTH)
            )
            remaining_df = (
                self._scan(table, bulk_dirs).where(
                    ~F.col("batch_id").isin(list(batch_ids))
                )
                if bulk_dirs
                else None
            )
            self._replace_partitions(
                table, single_dirs + bulk_dirs, remaining_df, archive_path
            )

    def retire_in_bulk(self, table: TableSpec, batches_df: DataFrame) -> None:
        """Like :meth:`retire_batches`, but rewrite bulk partitions with one anti join and collect only partition names."""
        entry_names = list_entry_names(self.spark, f"{self.path}/{table.name}")
        existing_df = create_local_df(
            self.spark, [{"name": name} for name in entry_names], "name string"
        )

        def find_affected_partitions(width: int) -> list[str]:
            candidates_df = batches_df.select(
                F.concat(
                    F.lit(f"{_PARTITION_COLUMN}="), _batch_range_label(width)
                ).alias("name")
            ).distinct()
            return [
                name
                for (name,) in candidates_df.join(
                    existing_df, "name", "left_semi"
                ).collect()
            ]

        single_dirs = find_affected_partitions(1)
        bulk_dirs = find_affected_partitions(BULK_PARTITION_WIDTH)
        remaining_df = (
            self._scan(table, bulk_dirs).join(batches_df, "batch_id", "left_anti")
            if bulk_dirs
            else None
        )
        self._replace_partitions(
            table, single_dirs + bulk_dirs, remaining_df, self._new_archive()
        )

    def _new_archive(self) -> str:
        return f"{self.path}/{SUPERSEDED_DIR}/{uuid.uuid4().hex}"

    def _replace_partitions(
        self,
        table: TableSpec,
        partitions: Sequence[str],
        remaining_df: DataFrame | None,
        archive_path: str,
    ) -> None:
        """Archive the given partitions and replace them with ``remaining_df``, if any, as bulk partitions."""
        staging_path = f"{archive_path}/_copies/{table.name}"
        if remaining_df is not None:
            _write_range_partitions(
                remaining_df.select(*table.schema.names),
                staging_path,
                BULK_PARTITION_WIDTH,
            )
        if partitions:
            archive_and_replace(
                self.spark,
                f"{self.path}/{table.name}",
                partitions,
                staging_path,
                f"{archive_path}/{table.name}",
            )

    def _ranges(
        self, table: TableSpec, batch_ids: Sequence[int], width: int
    ) -> list[str]:
        """Return the existing ``batch_range`` values of the given width that may contain any of the batches."""
        range_starts = sorted({batch_id - batch_id % width for batch_id in batch_ids})
        labels = [f"{start}to{start + width - 1}" for start in range_starts]
        return [
            label
            for label in labels
            if exists(
                self.spark, f"{self.path}/{table.name}/{_PARTITION_COLUMN}={label}"
            )
        ]

    def _scan(self, table: TableSpec, partitions: Sequence[str]) -> DataFrame:
        folder = f"{self.path}/{table.name}"
        schema = StructType([*table.schema]).add(_PARTITION_COLUMN, "string")
        if not partitions:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*[f"{folder}/{partition}" for partition in partitions])

    def publish_report(self, name: str, df: DataFrame) -> None:
        """Overwrite the report with a single Parquet file."""
        folder = self._reports.setdefault(
            name, OutputFolder(self.spark, f"{self.path}/{name}")
        )
        folder.replace(df.coalesce(1).write.parquet)

    def read_report(self, name: str) -> DataFrame:
        """Read the report's folder."""
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass
class JdbcStore:
    """Store tables in a SQL database. ``options`` are Spark JDBC options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    _existing: set[str] = field(default_factory=set, init=False, repr=False)

    def append(self, table: TableSpec, df: DataFrame, bulk: bool = False) -> int:
        """Insert rows using at most ``max_connections`` connections.

        Rows are first materialized across all executors, so cast errors surface before anything is inserted.
        """
        materialized_df = materialize(table.typed(df))
        self._create(table)
        self._insert(table, materialized_df)
        return materialized_df.count()

    def read(
        self, table: TableSpec, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read in parallel, pushing the batch filter down to the database.

        Reads are partitioned by ``id`` modulo ``max_connections``, which also splits a single large batch.
        Tables without an ``id`` column use ``batch_id``.
        """
        self._create(table)
        partition_col = self._quoted("id" if "id" in table.schema.names else "batch_id")
        predicates = [
            f"ABS(MOD(COALESCE({partition_col}, 0), {self.max_connections})) = {n}"
            for n in range(self.max_connections)
        ]
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=predicates,
            properties=self._options(table.name),
        )
        return table.typed(_filter_by_batch_ids(df, batch_ids))

    def retire_batches(
        self, tables: Sequence[TableSpec], batch_ids: Sequence[int]
    ) -> None:
        """Delete the given batches from all the tables in a single transaction."""
        if not batch_ids:
            return
        for table in tables:
            self._create(table)
        predicate = f"{self._quoted('batch_id')} IN ({', '.join(str(int(batch_id)) for batch_id in batch_ids)})"
        self._execute(f"DELETE FROM {table.name} WHERE {predicate}" for table in tables)

    def retire_in_bulk(self, table: TableSpec, batches_df: DataFrame) -> None:
        """Delete the batches in chunks to limit statement length, with one transaction per chunk."""
        batch_id_iter = (
            batch_id
            for (batch_id,) in batches_df.select("batch_id")
            .orderBy("batch_id")
            .toLocalIterator()
        )
        while batch_ids := list(islice(batch_id_iter, _BATCHES_PER_DELETE)):
            self.retire_batches([table], batch_ids)

    def publish_report(self, name: str, df: DataFrame) -> None:
        """Truncate and reload the report's table, preserving its grants."""
        df.write.format("jdbc").options(truncate=True, **self._options(name)).mode(
            "overwrite"
        ).save()

    def read_report(self, name: str) -> DataFrame:
        """Read the report's table."""
        return self.spark.read.format("jdbc").options(**self._options(name)).load()

    def _insert(self, table: TableSpec, df: DataFrame, mode: str = "append") -> None:
        writer = (
            table.typed(df).write.format("jdbc").options(**self._options(table.name))
        )
        if table.text_lengths:
            column_types = ", ".join(
                f"{name} VARCHAR({length})"
                for name, length in table.text_lengths.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode(mode).save()

    def _create(self, table: TableSpec) -> None:
        """Create the table, with an index on ``batch_id``, if it does not exist."""
        if table.name in self._existing:
            return
        try:
            self._insert(
                table,
                create_local_df(self.spark, [], table.schema),
                mode="errorifexists",
            )
        except PySparkException as error:
            if error.getCondition() not in _TABLE_EXISTS_ERRORS:
                raise
        else:
            self._execute(
                [
                    f"CREATE INDEX {table.name}_batch ON {table.name} ({self._quoted('batch_id')})"
                ]
            )
        self._existing.add(table.name)

    def _execute(self, statements: Iterable[str]) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _options(self, table_name: str) -> dict[str, str]:
        defaults = {
            "numPartitions": str(self.max_connections),
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table_name}


def _batch_range_label(width: int) -> Column:
    start = F.col("batch_id") - F.pmod("batch_id", F.lit(width))
    return F.concat_ws("to", start, start + (width - 1))


def _write_range_partitions(df: DataFrame, folder: str, width: int) -> int:
    rebalanced_df = df.withColumn(_PARTITION_COLUMN, _batch_range_label(width)).hint(
        "rebalance", _PARTITION_COLUMN
    )
    observation = Observation()
    sorted_df = rebalanced_df.observe(
        observation, F.count("*").alias("rows")
    ).sortWithinPartitions(_PARTITION_COLUMN, "batch_id")
    sorted_df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(folder)
    return observation.get["rows"]


def _filter_by_batch_ids(df: DataFrame, batch_ids: Sequence[int] | None) -> DataFrame:
    return (
        df if batch_ids is None else df.where(F.col("batch_id").isin(list(batch_ids)))
    )


@dataclass(frozen=True)
class AppendResult:
    """Outcome of an append: the number of rows written, or the error if it failed."""

    table: str
    rows: int | None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether all rows were written."""
        return self.error is None


def try_append(store: Store, table: TableSpec, df: DataFrame) -> AppendResult:
    """Append in bulk mode and report the row count. Spark errors are logged and reported instead of raised."""
    try:
        row_count = store.append(table, df, bulk=True)
    except (PySparkException, Py4JJavaError) as error:
        log.error("could not append to %s: %s", table.name, error)
        return AppendResult(table.name, None, error)
    log.info("appended %d rows to %s", row_count, table.name)
    return AppendResult(table.name, row_count)
