"""Store token ids in raw binary shards, indexed by a minimal perfect hash from document id to location.

A store is a directory containing:

* ``shard-*.bin``: raw little-endian token ids, sorted by ``doc_id`` across shards;
* ``index-*.mph``: the pilots for one hash partition of the keys, then one ``INDEX_ENTRY_DTYPE`` record per key;
* ``manifest.json``: the token id dtype and the committed files. It is written last.

Each task attempt writes to a unique file name, and the manifest lists only committed attempts, so
a lost executor leaves at most an orphaned file. The directory must be on a file system that is
shared by all executors and supported by PyArrow.
"""

import json
import math
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_starts,
    splitmix64,
    unpack,
)
from carbon_strata.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from carbon_strata.llm.perfect_hash import (
    PILOT,
    bucket_count,
    buckets_of,
    find_pilots,
    slots_of,
)
from carbon_strata.llm.tasks import (
    Columns,
    chunks,
    map_groups,
    map_partitions,
    slice_by_size,
    stage,
    texts_of,
)
from carbon_strata.sources.folders import workspace

# The fingerprint is a bijective hash of the key, so lookups have no false positives.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
KEYS_PER_INDEX = 1 << 17
IDS_PER_READ = 1 << 20
_MANIFEST = "manifest.json"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store. ``shards`` holds (file, global token offset) pairs and ``indexes`` (file, key count)."""

    path: str
    dtype: str
    n_parts: int
    shards: dict[int, tuple[str, int]]
    indexes: dict[int, tuple[str, int]]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at ``path``. No Spark session is required, so a training job can use :meth:`get`."""
        filesystem, store_dir = _file_system(path)
        with filesystem.open_input_stream(f"{store_dir}/{_MANIFEST}") as source:
            manifest = json.loads(source.read())
        for section in ("shards", "indexes"):
            manifest[section] = {
                int(key): tuple(file_info)
                for key, file_info in manifest[section].items()
            }
        return cls(**{**manifest, "path": path})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, in at most three reads: pilot, index entry and ids."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        part_id = int.from_bytes(digest, "big", signed=True) % self.n_parts
        if part_id not in self.indexes:
            return None
        filename, n_keys = self.indexes[part_id]
        fingerprint = splitmix64(np.array([doc_id], np.int64))
        with self._open(filename) as index:
            slot = slots_of(
                fingerprint,
                _read(index, PILOT, buckets_of(fingerprint, n_keys)[0], 1),
                n_keys,
            )[0]
            entry = _read(
                index,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(n_keys) * PILOT.itemsize,
            )[0]
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with self._open(self.shards[int(entry["shard"])][0]) as shard:
            return _read(shard, np.dtype(self.dtype), entry["offset"], entry["length"])

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys_df`` with a stored ``doc_id``.

        ``start`` is the document's global token offset, and ``ids`` are little-endian unsigned 32-bit
        integers. Only keys and locations are shuffled, and reads of adjacent documents are coalesced.
        """
        store = keys_df.sparkSession.sparkContext.broadcast(self)
        lookup_df = (
            keys_df.select(F.col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _part(self.n_parts))
        )
        by_part_df = lookup_df.hint("rebalance", "part").sortWithinPartitions("part")
        schema = "doc_id long, shard int, offset long, length int"
        locations_df = map_partitions(
            by_part_df, lambda batches: store.value._locate(batches), schema
        )
        by_shard_df = locations_df.repartition(
            max(1, len(self.shards)), "shard", F.expr(f"offset DIV {IDS_PER_READ}")
        )
        sorted_df = by_shard_df.sortWithinPartitions("shard", "offset")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            sorted_df, lambda batches: store.value._load(batches), schema
        )

    def _open(self, filename: str) -> pa.NativeFile:
        filesystem, store_dir = _file_system(self.path)
        return filesystem.open_input_file(f"{store_dir}/{filename}")

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(1)
        def load_index(filename: str, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
            with self._open(filename) as index:
                pilots = _read(index, PILOT, 0, bucket_count(n_keys))
                return pilots, _read(
                    index, INDEX_ENTRY_DTYPE, 0, n_keys, skip=pilots.nbytes
                )

        for part_id, batch in _split_batches_by_key(batches, "part"):
            if part_id in self.indexes:
                pilots, entries = load_index(*self.indexes[part_id])
                keys = batch["doc_id"].to_numpy()
                fingerprints, n_keys = splitmix64(keys), len(entries)
                candidates = entries[
                    slots_of(
                        fingerprints, pilots[buckets_of(fingerprints, n_keys)], n_keys
                    )
                ]
                is_hit = candidates["fingerprint"] == fingerprints
                yield {
                    "doc_id": keys[is_hit],
                    **{
                        name: candidates[name][is_hit]
                        for name in INDEX_ENTRY_DTYPE.names
                    },
                }

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, batch in _split_batches_by_key(batches, "shard"):
            filename, shard_offset = self.shards[shard_id]
            with self._open(filename) as shard:
                for row_slice in slice_by_size(
                    batch["length"].to_numpy(), IDS_PER_READ
                ):
                    offsets, lengths = (
                        batch["offset"][row_slice].to_numpy(),
                        batch["length"][row_slice].to_numpy(),
                    )
                    output_offsets = lengths_to_offsets(lengths)
                    read_starts = np.flatnonzero(
                        run_starts(offsets - output_offsets[:-1])
                    )
                    read_spans = zip(
                        offsets[read_starts], np.add.reduceat(lengths, read_starts)
                    )
                    ids = np.concatenate(
                        [
                            _read(shard, np.dtype(self.dtype), *span)
                            for span in read_spans
                        ]
                    )
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "start": shard_offset + offsets,
                        "n_tokens": lengths,
                        "ids": pack(ids.astype("<u4"), output_offsets),
                    }


def write_token_store(
    docs: DataFrame, path: str, encoder: Encoder, keys_per_index: int = KEYS_PER_INDEX
) -> TokenStore:
    """Encode a corpus into a new store at ``path``, writing one shard per ``doc_id`` range partition.

    Null and empty texts are stored as just the end token, and long texts are not truncated. Rows are
    deduplicated by ``doc_id``, keeping the text that sorts first, and rows with a null id are dropped.
    An empty corpus produces an empty store. Raises ``FileExistsError`` if ``path`` already contains a store.
    """
    path = path if re.match(r"\w+:/", path) else os.path.abspath(path)
    filesystem, store_dir = _file_system(path)
    if filesystem.get_file_info(f"{store_dir}/{_MANIFEST}").is_file:
        raise FileExistsError(f"{path} holds a token store already")
    filesystem.create_dir(store_dir)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    sorted_df = (
        texts_of(docs)
        .dropna()
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "doc_id long, shard int, file string, offset long, length int"
    written_df = map_partitions(
        sorted_df,
        lambda batches: _write_shard(batches, path, broadcast_encoder.value),
        schema,
    )

    with workspace(docs.sparkSession, "token-places") as scratch_dir:
        locations_df = stage(written_df, scratch_dir)
        shard_stats = sorted(
            locations_df.groupBy("shard", "file")
            .agg(F.sum("length"), F.count("*"))
            .collect()
        )
        n_parts = max(
            1, math.ceil(sum(n_docs for *_, n_docs in shard_stats) / keys_per_index)
        )
        parts_df = locations_df.drop("file").withColumn("part", _part(n_parts))
        index_df = map_groups(
            parts_df,
            ["part"],
            lambda group: _write_index(group, path),
            "part int, file string, keys long",
        )
        indexes = {
            part_id: (filename, n_keys)
            for part_id, filename, n_keys in index_df.collect()
        }

    shard_offsets = lengths_to_offsets(
        [n_tokens for _, _, n_tokens, _ in shard_stats]
    ).tolist()
    shards = {
        row.shard: (row.file, shard_offset)
        for row, shard_offset in zip(shard_stats, shard_offsets)
    }
    store = TokenStore(path, encoder.dtype.str, n_parts, shards, indexes)
    tmp_manifest_path = f"{store_dir}/_{uuid.uuid4().hex}.json"
    with filesystem.open_output_stream(tmp_manifest_path) as sink:
        sink.write(json.dumps(asdict(store)).encode())
    filesystem.move(tmp_manifest_path, f"{store_dir}/{_MANIFEST}")
    return store


def _write_shard(
    batches: Iterator[pa.RecordBatch], path: str, encoder: Encoder
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    last_key = None
    filesystem, store_dir = _file_system(path)
    with filesystem.open_output_stream(f"{store_dir}/{filename}") as shard:
        for chunk in chunks(chain([first_batch], batches), limit=ENCODING_CHUNK_BYTES):
            keys = chunk["doc_id"].to_numpy()
            is_new_key = run_starts(keys)
            is_new_key[0], last_key = keys[0] != last_key, keys[-1]
            ids, offsets = unpack(
                encoder.encode(chunk["text"].filter(is_new_key)), encoder.dtype
            )
            shard.write(pa.py_buffer(ids))
            yield {
                "doc_id": keys[is_new_key],
                "shard": pa.repeat(shard_id, len(offsets) - 1),
                "file": pa.repeat(filename, len(offsets) - 1),
                "offset": tokens_written + offsets[:-1],
                "length": np.diff(offsets),
            }
            tokens_written += len(ids)


def _write_index(locations: pa.Table, path: str) -> Columns:
    fingerprints = splitmix64(locations["doc_id"].to_numpy())
    n_keys = len(locations)
    part_id = locations["part"][0].as_py()
    pilots = find_pilots(fingerprints)
    slots = slots_of(fingerprints, pilots[buckets_of(fingerprints, n_keys)], n_keys)
    entries = np.zeros(n_keys, INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for field in ("shard", "offset", "length"):
        entries[field][slots] = locations[field].to_numpy()
    filename = f"index-{part_id:06d}-{uuid.uuid4().hex}.mph"
    filesystem, store_dir = _file_system(path)
    with filesystem.open_output_stream(f"{store_dir}/{filename}") as index:
        index.write(pilots.tobytes() + entries.tobytes())
    return {"part": [part_id], "file": [filename], "keys": [n_keys]}


def _part(n_parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_parts))


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[key].to_numpy()
        bounds = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
        for start, stop in zip(bounds, bounds[1:]):
            yield int(values[start]), batch[start:stop]


def _read(
    source: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    buffer = source.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype, int(count))


@lru_cache(16)
def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
