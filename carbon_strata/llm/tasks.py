"""Helpers for running Python over a corpus in bounded chunks and staging intermediate tables in shared storage."""

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbon_strata.llm.arrays import lengths_to_offsets
from carbon_strata.session import new_scratch_path, get_shared_dir
from carbon_strata.sources.folders import write_bytes

Columns = Mapping[str, Any]

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 10_000
# Stay below a power of two: Arrow buffers grow by doubling, and a batch's last row can exceed the limit.
BATCH_BYTES = 7 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).resolve().parent.parent
_contexts_with_package = weakref.WeakSet()
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def texts_of(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def stage(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table under ``staging_dir`` (default: the shared directory) and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning in later steps.
    """
    spark = df.sparkSession
    path = f"{staging_dir or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Both Arrow's allocator and the C allocator used by NumPy retain freed memory. Workers are reused across
    tasks, so they would otherwise hold the peak usage of both, in addition to the executor heap.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column, so working memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[by]).to_numpy(), limit):
            yield batch[row_slice]
        release_memory()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    spark_schema, arrow_schema = _prepare_workers_and_schemas(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            batch
            for columns in func(batches)
            for batch in pa.table(dict(columns), arrow_schema).to_batches()
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, by, limit)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must keep group sizes bounded."""
    spark_schema, arrow_schema = _prepare_workers_and_schemas(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(dict(func(group)), arrow_schema)
        release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def _prepare_workers_and_schemas(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    prepare_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size, unless the session already sets a limit.

    Each batch has three copies outside the executor heap: the vectors, the serialized message and the worker's copy.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was loaded from an archive shipped by ``--py-files``."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
