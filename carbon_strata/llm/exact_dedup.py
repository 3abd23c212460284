"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a prefix of the SHA-256 of its bytes with whitespace removed. The directory maps the
top bits of a key to a bucket, and each bucket is a Parquet folder written by a single task. Keys can
collide, so the task chains the distinct texts under each key and compares their bytes.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from itertools import count, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import to_object_array
from carbon_strata.llm.selection import apply_decisions, text_hash
from carbon_strata.llm.tasks import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    Columns,
    chunks,
    map_partitions,
    stage,
    texts_of,
)
from carbon_strata.operators.groups import join_summary
from carbon_strata.session import materialize
from carbon_strata.sources.folders import VersionedFolder, workspace

BUCKET_BYTES = 32 << 20
# Caps the directory size. Buckets at this depth keep growing, which is safe because tasks stream them.
MAX_DEPTH = 22
# Caps the number of shuffle partitions. With more buckets than this, a task processes several.
MAX_OWNERS = 1 << 16
WHITE_SPACE = b" \t\n\v\f\r"

_COMBINE_CHUNK_BYTES = 16 << 20
_RECORD_SCHEMA = "key long, content binary, size long, run long, group_size long, keep_chars long, keep_id long"
_RUNS_SCHEMA = f"{_RECORD_SCHEMA}, text_sha256 string, doc_ids array<long>, text_hashes array<long>"
_BUCKETED_SCHEMA = f"{_RECORD_SCHEMA}, bucket int, link int, is_entry boolean"
_RECORD_COLUMNS = [column.split()[0] for column in _RECORD_SCHEMA.split(", ")]


@dataclass(slots=True)
class _Record:
    """A group of duplicate rows and the one to keep. ``run`` identifies the chunk-level group containing that row."""

    key: int
    content: bytes
    size: int
    run: int | None
    group_size: int
    keep_chars: int
    keep_id: int | None
    bucket: int = 0
    link: int = 0
    is_entry: bool = True


class BucketDirectory:
    """Maps the top ``depth`` bits of a key to its bucket. A bucket ID is a 1 bit followed by its key prefix."""

    def __init__(self, buckets: Iterable[int] = (1,)):
        buckets = np.fromiter(buckets, np.int64)
        self.depth = int(self.local_depths(buckets).max())
        unused_bits = self.depth - self.local_depths(buckets)
        order = np.argsort(buckets << unused_bits)
        self.slots = np.repeat(buckets[order], 1 << unused_bits[order])

    @staticmethod
    def local_depths(buckets: np.ndarray) -> np.ndarray:
        """Return the length in bits of each bucket's key prefix."""
        return np.frexp(buckets)[1].astype(np.int64) - 1

    def split(self, buckets: np.ndarray) -> None:
        """Split buckets on their next bit, doubling the directory if any is already at the global depth."""
        if self.local_depths(buckets).max() == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        split_slots = np.flatnonzero(np.isin(self.slots, buckets))
        next_bits = (
            split_slots >> (self.depth - self.local_depths(self.slots[split_slots]) - 1)
            & 1
        )
        self.slots[split_slots] = 2 * self.slots[split_slots] + next_bits


class TextIndex:
    """Persistent index of the distinct texts added so far, stored at ``path``. Assumes a single writer.

    Each addition writes new files for the affected buckets and then commits a new directory, so a failed
    write leaves the index unchanged. ``key_bits`` must stay the same for the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 62,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits
        self._versions = VersionedFolder(spark, f"{self.path}/directory")

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket to the ID of the write that stores it, or to None if it is empty."""
        paths = self._versions.current_paths()
        return dict(self.spark.read.parquet(*paths).collect()) if paths else {1: None}

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a corpus and deduplicate it against all rows added so far. See :func:`find_exact_duplicates`."""
        write_ids = self.buckets()
        directory = BucketDirectory(write_ids)
        write_id = f"write-{uuid.uuid4().hex}"
        key_bits = self.key_bits
        with workspace(self.spark, "text-runs") as scratch_dir:
            combined = map_partitions(
                texts_of(docs, text_hash()),
                lambda batches: _combine(batches, key_bits),
                _RUNS_SCHEMA,
            )
            runs = stage(combined, scratch_dir)
            records = self._with_stored_entries(
                runs.select(_RECORD_COLUMNS), directory, write_ids
            )
            old_slots = directory.slots.copy()
            old_depth = directory.depth
            nonempty_buckets, rewritten_slots = self._split_overfull(directory, records)
            partitioned = self._send_to_owners(records, directory, nonempty_buckets)
            bucketed = map_partitions(
                partitioned.sortWithinPartitions("key"),
                _assign_buckets,
                _BUCKETED_SCHEMA,
            )
            bucketed.write.partitionBy("bucket").parquet(
                f"{self.path}/{write_id}", compression="zstd"
            )
            decisions = materialize(
                _build_dedup_decisions(
                    runs,
                    self.spark.read.schema(_BUCKETED_SCHEMA).parquet(
                        f"{self.path}/{write_id}"
                    ),
                )
            )

        stale_buckets = set(
            old_slots[rewritten_slots >> (directory.depth - old_depth)].tolist()
        )
        write_ids = {
            bucket: stored_id
            for bucket, stored_id in write_ids.items()
            if bucket not in stale_buckets
        }
        write_ids.update(dict.fromkeys(nonempty_buckets.tolist(), write_id))
        buckets = np.unique(directory.slots).tolist()
        manifest = pa.table(
            {
                "bucket": buckets,
                "write": pa.array(map(write_ids.get, buckets), pa.string()),
            }
        )
        self._versions.replace(
            self.spark.createDataFrame(manifest).coalesce(1).write.parquet
        )
        return decisions

    def _top_bits(self, depth: int) -> Column:
        return F.shiftright("key", self.key_bits - depth).alias("slot")

    def _with_stored_entries(
        self, records: DataFrame, directory: BucketDirectory, write_ids: dict
    ) -> DataFrame:
        """Union the records with the stored entries of the buckets they hash to. Other buckets are not read."""
        if not any(write_ids.values()):
            return records
        slots = (
            records.select(self._top_bits(directory.depth))
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        )
        affected_buckets = [
            bucket
            for bucket in np.unique(directory.slots[slots]).tolist()
            if write_ids[bucket]
        ]
        if not affected_buckets:
            return records
        paths = [
            f"{self.path}/{write_ids[bucket]}/bucket={bucket}"
            for bucket in affected_buckets
        ]
        entries = (
            self.spark.read.schema(_BUCKETED_SCHEMA).parquet(*paths).where("is_entry")
        )
        return records.union(
            entries.withColumn("run", F.lit(None).cast("long")).select(_RECORD_COLUMNS)
        )

    def _split_overfull(
        self, directory: BucketDirectory, records: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split oversized buckets until the records fit, and return the buckets and slots that contain records.

        Each pass aggregates sizes a few bits deeper than the directory, so it can decide several doublings at once.
        """
        key_sizes = records.groupBy("key").agg(F.max("size").alias("size"))
        max_depth = min(MAX_DEPTH, self.key_bits)
        while True:
            depth = min(directory.depth + 6, max_depth)
            prefix_stats = (
                key_sizes.groupBy(self._top_bits(depth))
                .agg(F.sum("size"), F.count("*"))
                .toArrow()
            )
            prefixes, sizes, counts = (
                column.to_numpy() for column in prefix_stats.columns
            )
            while True:
                slots = prefixes >> (depth - directory.depth)
                buckets, inverse = np.unique(
                    directory.slots[slots], return_inverse=True
                )
                oversized = (np.bincount(inverse, sizes) > self.bucket_bytes) & (
                    np.bincount(inverse, counts) > 1
                )
                splittable = buckets[
                    oversized & (directory.local_depths(buckets) < depth)
                ]
                if not len(splittable):
                    break
                directory.split(splittable)
            if depth == max_depth or not oversized.any():
                return buckets, slots

    def _send_to_owners(
        self,
        records: DataFrame,
        directory: BucketDirectory,
        nonempty_buckets: np.ndarray,
    ) -> DataFrame:
        """Add a ``bucket`` column and repartition so that each bucket is handled by a single task."""
        n_buckets = max(1, len(nonempty_buckets))
        n_partitions = min(n_buckets, MAX_OWNERS)
        slot_lookup = {
            "slot": np.arange(len(directory.slots)),
            "bucket": directory.slots.astype(np.int32),
            "owner": (
                np.searchsorted(nonempty_buckets, directory.slots)
                * n_partitions
                // n_buckets
            ).astype(np.int32),
        }
        with_slot = records.select("*", self._top_bits(directory.depth))
        with_bucket = with_slot.join(
            F.broadcast(self.spark.createDataFrame(pa.table(slot_lookup))), "slot"
        )
        return with_bucket.repartitionById(n_partitions, "owner").drop("slot", "owner")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows whose texts are identical ignoring ASCII whitespace, and pick one row to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of
    the text without whitespace, and ``text_hash``. The row with the most code points is kept, with ties
    broken by smallest ID, nulls last. At most one of several identical rows is ``kept``. Null, empty and
    blank texts form one group, long texts are not truncated, and an empty corpus returns no rows.

    Duplicates are combined map-side, so a hot key shuffles only one record per chunk.
    """
    with workspace(docs.sparkSession, "text-index") as index_dir:
        return TextIndex(docs.sparkSession, index_dir, bucket_bytes).add(docs)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return apply_decisions(docs, find_exact_duplicates(docs), F.col("kept"))


def _keep_priority(n_chars: int, doc_id: int | None) -> tuple[int, bool, int]:
    return n_chars, doc_id is not None, -(doc_id or 0)


def _records_to_columns(records: list[_Record]) -> dict[str, list]:
    return {
        field.name: list(map(attrgetter(field.name), records))
        for field in fields(_Record)
    }


def _combine(batches: Iterator[pa.RecordBatch], key_bits: int) -> Iterator[Columns]:
    """Pre-aggregate each chunk into one run per distinct text: its record and its rows, highest priority first."""
    run_ids = count(TaskContext.get().partitionId() << 32)
    for chunk in chunks(batches, limit=_COMBINE_CHUNK_BYTES):
        groups = defaultdict(list)
        columns = pc.utf8_length(chunk["text"]), chunk["doc_id"], chunk["text_hash"]
        rows = zip(*(column.to_pylist() for column in columns))
        for text, row in zip(to_object_array(chunk["text"].cast(pa.binary())), rows):
            groups[text.translate(None, WHITE_SPACE)].append(row)
        records = []
        digests = [hashlib.sha256(content).hexdigest() for content in groups]
        for (content, members), digest in zip(groups.items(), digests):
            members.sort(key=lambda row: _keep_priority(*row[:2]), reverse=True)
            key = int(digest[:16], 16) >> (64 - key_bits)
            records.append(
                _Record(
                    key,
                    content,
                    len(content),
                    next(run_ids),
                    len(members),
                    *members[0][:2],
                )
            )
        yield {
            **_records_to_columns(records),
            "text_sha256": digests,
            "doc_ids": [
                [doc_id for _, doc_id, _ in members] for members in groups.values()
            ],
            "text_hashes": [
                [hash_value for _, _, hash_value in members]
                for members in groups.values()
            ],
        }


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Deduplicate one partition's records and yield them in bounded chunks. The input must be sorted by key."""
    records = (
        _Record(**row)
        for chunk in chunks(batches, "content")
        for row in chunk.to_pylist()
    )
    buffer, buffer_bytes = [], 0
    for _, key_group in groupby(records, attrgetter("key")):
        for record in _deduplicate_key_group(key_group):
            buffer.append(record)
            buffer_bytes += len(record.content)
            if buffer_bytes >= CHUNK_BYTES or len(buffer) >= CHUNK_ROWS:
                yield _records_to_columns(buffer)
                buffer, buffer_bytes = [], 0
    yield _records_to_columns(buffer)


def _deduplicate_key_group(key_group: Iterable[_Record]) -> Iterator[_Record]:
    """Yield an index entry for each distinct text under one key, and a pointer to it for each duplicate run."""
    chain: list[_Record] = []
    for record in key_group:
        record.link = next(
            (entry.link for entry in chain if entry.content == record.content),
            len(chain),
        )
        if record.link == len(chain):
            chain.append(record)
            continue
        candidates = (chain[record.link], record)
        duplicate, survivor = sorted(
            candidates,
            key=lambda r: (_keep_priority(r.keep_chars, r.keep_id), r.run is None),
        )
        survivor.group_size += duplicate.group_size
        chain[record.link] = survivor
        yield replace(duplicate, content=b"", is_entry=False)
    yield from chain


def _build_dedup_decisions(runs: DataFrame, bucketed: DataFrame) -> DataFrame:
    entries = bucketed.where("is_entry")
    decision_cols = ["run", "keep_id", "group_size", "is_entry"]
    groups = entries.where("group_size > 1").select(
        "key", "link", "keep_id", "group_size"
    )
    duplicates = join_summary(
        bucketed.where("NOT is_entry").select("key", "link", "run", "is_entry"),
        groups,
        ["key", "link"],
    )
    run_decisions = entries.select(decision_cols).union(
        duplicates.select(decision_cols)
    )
    joined = runs.select("run", "text_sha256", "doc_ids", "text_hashes").join(
        run_decisions, "run"
    )
    exploded = joined.select(
        "*", F.posexplode(F.arrays_zip("doc_ids", "text_hashes")).alias("place", "row")
    )
    return exploded.select(
        F.col("row.doc_ids").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("is_entry") & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
        F.col("row.text_hashes").alias("text_hash"),
    )
