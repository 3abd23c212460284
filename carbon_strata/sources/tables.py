"""Parquet tables stored in versioned folders."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carbon_strata.functions.missing import column_named
from carbon_strata.operators.groups import latest_per_key
from carbon_strata.session import create_local_df
from carbon_strata.sources.folders import VersionedFolder, total_bytes

# Compaction rewrites the whole keyed table once its increments reach this fraction of the base size.
COMPACTION_RATIO = 0.25


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet from the given paths, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


class ParquetTable:
    """A Parquet table with atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = VersionedFolder(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return read_parquet(self.folder.spark, self.folder.current_paths(), self.schema)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Streams pass their trigger id as ``version`` to make retries idempotent."""
        self.folder.add(self._writer(rows), version)

    def replace(self, rows: DataFrame, keep_base: bool = False) -> None:
        """Overwrite the table. With ``keep_base``, replace only the rows appended since the last full overwrite."""
        self.folder.replace(self._writer(rows), keep_base)

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        return rows.select(*map(column_named, self.schema.names)).write.parquet


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the input, not the table size.

    Each upsert is appended as an increment. At ``max_increments``, the increments are compacted into one,
    or into the base if they reach ``COMPACTION_RATIO`` of its size. Deduplication keeps the row with the
    highest ``order``, breaking ties by latest upsert. Files are sorted by key to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_increments: int = 32,
    ):
        self._stored = ParquetTable(
            spark, path, StructType([*schema, StructField("_version", LongType())])
        )
        self.keys = keys
        self.order = order
        self.max_increments = max_increments

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the latest row per key. ``key_filter`` is an optional predicate on the key columns."""
        paths = self._stored.folder.current_paths()
        df = read_parquet(self._stored.folder.spark, paths, self._stored.schema)
        if key_filter is not None:
            df = df.where(key_filter)
        if len(paths) > 1:
            df = latest_per_key(df, self.keys, [*self.order, "_version"])
        return df.drop("_version")

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones. Without an ``order``, ``rows`` must not contain duplicate keys."""
        if self.order:
            rows = latest_per_key(rows, self.keys, self.order)
        self._stored.append(self._versioned(rows))
        spark, (base_path, *increment_paths) = (
            self._stored.folder.spark,
            self._stored.folder.current_paths(),
        )
        if len(increment_paths) < self.max_increments:
            return
        increment_bytes = sum(total_bytes(spark, path) for path in increment_paths)
        if base_path.endswith(
            ".full"
        ) and increment_bytes < COMPACTION_RATIO * total_bytes(spark, base_path):
            increments_df = read_parquet(spark, increment_paths, self._stored.schema)
            latest_df = latest_per_key(
                increments_df, self.keys, [*self.order, "_version"]
            )
            self._stored.replace(self._versioned(latest_df), keep_base=True)
        else:
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have one row per key."""
        self._stored.replace(self._versioned(rows))

    def _versioned(self, rows: DataFrame) -> DataFrame:
        version = F.lit(self._stored.folder.next_version()).cast("long")
        return rows.withColumn("_version", version).sortWithinPartitions(*self.keys)
