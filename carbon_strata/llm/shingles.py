"""Build each document's set of word shingles, sorted by ascending document frequency.

Document frequencies are exact and corpus-wide. To avoid one Spark row per shingle, each chunk of
documents emits one packed list of distinct shingles per hash range, and only shingles that occur in
more than one document are shuffled back. A hot shingle is therefore shuffled once per chunk, and
:mod:`~carbon_strata.llm.relay` limits the number of chunks per group. Shingles that occur only once
cannot match another document, so only their count is kept.

Shingles are represented by 56-bit hashes. For a pair of 1,000-word texts, the collision probability is about 1e-10.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import (
    find_sorted_indices,
    hash_cells,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    concat_ranges,
    run_starts,
    splitmix64,
    unpack,
)
from carbon_strata.llm.relay import FAN_OUT, GROUP, with_other_bundle_counts
from carbon_strata.llm.selection import text_hash
from carbon_strata.llm.tasks import (
    CHUNK_ROWS,
    Columns,
    chunks,
    map_groups,
    map_partitions,
    texts_of,
)
from carbon_strata.llm.words import split_words

HASH_BITS = 56
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
TEXT_BYTES_PER_RANGE = 8 << 20
# A token's top byte stores its log-scaled document frequency, with this many steps per doubling.
_STEPS_PER_DOUBLING = 6

# Each chunk has one header row (non-null roster) that passes through the aggregation unchanged. It lists
# the chunk's documents and every (shingle, document) posting except the first for each shingle.
_ROSTER = "roster array<struct<doc_id: long, text_hash: long, n_shingles: long>>"
_LISTS = (
    f"range long, chunk long, shingles binary, holders binary, counts binary, {_ROSTER}"
)
_REPLIES = f"chunk long, shingles binary, holders binary, {_ROSTER}"
_SETS = "row long, doc_id long, text_hash long, n_shingles long, n_shared long, anchor long, tokens binary"


def shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    scratch_dir: str,
    range_bytes: int = TEXT_BYTES_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row per input row, with a unique ``row`` number, ``doc_id``, ``text_hash`` and ``n_shingles``.

    ``tokens`` holds the document's ``n_shared`` shared shingles as sorted 64-bit integers, with the frequency
    in the high bits and the hash in the low bits. ``anchor`` is their minimum hash. ``tokens`` is empty if
    the document shares too few shingles to reach ``threshold``.
    """
    texts_df = texts_of(docs, text_hash())
    n_groups = max(
        1,
        math.ceil(
            (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / range_bytes
        ),
    )
    n_bundles = math.ceil(n_groups / fan_out)
    n_ranges = math.ceil(n_groups / n_bundles)
    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text_hash")
    postings_df = map_partitions(
        sorted_df,
        lambda batches: _list_shingles(batches, shingle_size, n_ranges),
        _LISTS,
    )
    bundled_df = postings_df.withColumn(
        "bundle", F.pmod(F.xxhash64("chunk"), F.lit(n_bundles))
    )
    counts_df = with_other_bundle_counts(
        bundled_df, np.uint16, n_ranges, n_bundles, fan_out, scratch_dir
    )
    shared_df = map_groups(counts_df, GROUP, _count_range, _REPLIES)
    return map_groups(
        shared_df, ["chunk"], lambda group: _assemble_sets(group, threshold), _SETS
    )


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles a set of each size must share to reach ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _postings(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash and then index."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle of all its words.
    word_hashes = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    word_hashes[np.arange(len(words.codes)) + shingle_size * words.owners] = hash_cells(
        words.distinct
    )[words.codes]
    windows = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(shingle_size)) | np.uint64(1)
    ):
        windows += word_hashes[position : position + len(windows)] * multiplier
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = (
        splitmix64(
            windows[
                concat_ranges(
                    words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
                )
            ]
        )
        & HASH_MASK
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = lengths_to_segment_ids(counts).astype(np.uint16)[order]
    is_distinct = run_starts(hashes, doc_indices)
    return hashes[is_distinct], doc_indices[is_distinct]


def _list_shingles(
    batches: Iterator[pa.RecordBatch], shingle_size: int, n_ranges: int
) -> Iterator[Columns]:
    for chunk_id, chunk in enumerate(
        chunks(batches), TaskContext.get().partitionId() << 20
    ):
        hashes, doc_indices = _postings(chunk["text"], shingle_size)
        is_first = run_starts(hashes)
        doc_fields = [
            chunk["doc_id"],
            chunk["text_hash"],
            pa.array(np.bincount(doc_indices, minlength=len(chunk))),
        ]
        doc_metadata = pa.StructArray.from_arrays(
            doc_fields, ["doc_id", "text_hash", "n_shingles"]
        )
        yield {
            "range": (splitmix64(np.array([chunk_id])) % np.uint64(n_ranges)).astype(
                np.int64
            ),
            "chunk": [chunk_id],
            "shingles": [hashes[~is_first].tobytes()],
            "holders": [doc_indices[~is_first].tobytes()],
            "counts": [b""],
            "roster": pa.ListArray.from_arrays([0, len(doc_metadata)], doc_metadata),
        }
        counts = np.diff(np.append(np.flatnonzero(is_first), len(is_first))).astype(
            np.uint16
        )
        hashes = hashes[is_first]
        doc_indices = doc_indices[is_first]
        range_ids = (hashes % np.uint64(n_ranges)).astype(np.int64)
        order = np.argsort(range_ids * CHUNK_ROWS + doc_indices)
        offsets = np.append(np.flatnonzero(run_starts(range_ids[order])), len(order))
        yield {
            "range": range_ids[order[offsets[:-1]]],
            "chunk": np.full(len(offsets) - 1, chunk_id),
            "shingles": pack(hashes[order], offsets),
            "holders": pack(doc_indices[order], offsets),
            "counts": pack(counts[order], offsets),
            "roster": [None] * (len(offsets) - 1),
        }


def _split_by_null(group: pa.Table, column: str) -> tuple[pa.Table, pa.Table]:
    return group.filter(group[column].is_valid()), group.filter(group[column].is_null())


def _count_range(group: pa.Table) -> Columns:
    """Sum the per-chunk counts and return each chunk's shared shingles, tagged with their document frequency."""
    headers, count_rows = _split_by_null(group, "roster")
    postings, other_bundles = _split_by_null(count_rows, "chunk")
    hashes, offsets = unpack(postings["shingles"], np.uint64)
    codes = np.unique(
        np.append(hashes, unpack(other_bundles["shingles"], np.uint64)[0]),
        return_inverse=True,
    )[1]
    counts = np.append(
        unpack(postings["counts"], np.uint16)[0],
        unpack(other_bundles["counts"], np.int64)[0],
    )
    frequencies = np.bincount(codes, counts)[codes[: len(hashes)]]
    shared_indices = np.flatnonzero(frequencies > 1)
    freq_bits = (_STEPS_PER_DOUBLING * np.log2(frequencies[shared_indices])).astype(
        np.uint64
    ) << np.uint64(HASH_BITS)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    shared_columns = {
        "chunk": postings["chunk"].combine_chunks(),
        "shingles": pack(hashes[shared_indices] | freq_bits, shared_offsets),
        "holders": pack(
            unpack(postings["holders"], np.uint16)[0][shared_indices], shared_offsets
        ),
        "roster": postings["roster"].combine_chunks(),
    }
    has_shared = pa.array(np.diff(shared_offsets) > 0)
    return {
        name: pa.concat_arrays(
            [values.filter(has_shared), *headers[name].cast(values.type).chunks]
        )
        for name, values in shared_columns.items()
    }


def _assemble_sets(group: pa.Table, threshold: Fraction) -> Columns:
    header, shared_postings = _split_by_null(group, "roster")
    doc_metadata = pc.list_flatten(header["roster"]).combine_chunks()
    sizes = doc_metadata.field("n_shingles").to_numpy()
    tokens = unpack(shared_postings["shingles"], np.uint64)[0]
    by_hash = tokens[np.argsort(tokens & HASH_MASK)]
    tokens = np.concatenate(
        [
            tokens,
            by_hash[
                find_sorted_indices(
                    by_hash & HASH_MASK, unpack(header["shingles"], np.uint64)[0]
                )
            ],
        ]
    )
    doc_indices = np.concatenate(
        [unpack(table["holders"], np.uint16)[0] for table in (shared_postings, header)]
    )

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    n_shared[n_shared < min_overlap(sizes, threshold)] = 0
    is_candidate = n_shared[doc_indices] > 0
    tokens = tokens[is_candidate]
    doc_indices = doc_indices[is_candidate]
    tokens = tokens[np.lexsort((tokens, doc_indices))]
    offsets = lengths_to_offsets(n_shared)
    anchors = np.zeros(len(sizes), np.int64)
    anchors[n_shared > 0] = np.minimum.reduceat(
        tokens & HASH_MASK, offsets[:-1][n_shared > 0]
    )
    return {
        "row": header["chunk"][0].as_py() * CHUNK_ROWS + np.arange(len(sizes)),
        "doc_id": doc_metadata.field("doc_id"),
        "text_hash": doc_metadata.field("text_hash"),
        "n_shingles": sizes,
        "n_shared": n_shared,
        "anchor": anchors,
        "tokens": pack(tokens, offsets),
    }
