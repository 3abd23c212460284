"""Tree aggregation of shingle counts that keeps every group small regardless of corpus size.

If every chunk wrote to every hash range, the packed lists would shrink to one shingle each as the corpus
grew, and a shingle present in every chunk would become a hot key in its range. Instead, each group
aggregates one hash range from one bundle of senders. It forwards its partial sums to finer ranges of larger
bundles until a single bundle covers all senders, and the results then propagate back down the tree.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbon_strata.llm.arrays import pack, run_starts, unpack
from carbon_strata.llm.tasks import Columns, map_groups, stage

# Number of groups that each group writes to, which is also its approximate fan-in.
FAN_OUT = 4096
GROUP = ["range", "bundle"]

_ANSWERS = "range long, bundle long, shingles binary, counts binary"


def with_other_bundle_counts(
    df: DataFrame,
    count_type: type,
    n_ranges: int,
    n_bundles: int,
    fan_out: int,
    scratch_dir: str,
) -> DataFrame:
    """Append rows to each group with the counts of its shingles across all other bundles.

    ``df`` holds packed ``shingles``, whose hash modulo ``n_ranges`` is their ``range``, and their ``counts``
    of type ``count_type``. Rows without counts pass through unchanged. Appended rows have 64-bit counts and
    nulls in any extra columns. Summing a shingle's counts within a group then gives its corpus-wide total.
    """
    if n_bundles == 1:
        return df
    df = stage(df, scratch_dir)
    fan = min(fan_out, n_bundles)
    local_counts = df.where("length(counts) > 0").select(*GROUP, "shingles", "counts")
    forward = partial(
        _forward_counts, count_type=count_type, n_ranges=n_ranges * fan, fan=fan
    )
    subtotals = map_groups(local_counts, GROUP, forward, f"{_ANSWERS}, sender long")
    totals = with_other_bundle_counts(
        subtotals,
        np.int64,
        n_ranges * fan,
        math.ceil(n_bundles / fan),
        fan_out,
        scratch_dir,
    )
    other_counts = map_groups(
        totals,
        GROUP,
        partial(_compute_other_sender_counts, n_ranges=n_ranges),
        _ANSWERS,
    )
    return df.unionByName(
        other_counts.where("bundle IS NOT NULL AND length(counts) > 0"),
        allowMissingColumns=True,
    )


def _forward_counts(
    group: pa.Table, count_type: type, n_ranges: int, fan: int
) -> Columns:
    hashes, codes = np.unique(
        unpack(group["shingles"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(codes, unpack(group["counts"], count_type)[0]).astype(np.int64)
    target_ranges = (hashes % np.uint64(n_ranges)).astype(np.int64)
    order = np.argsort(target_ranges)
    bounds = np.append(np.flatnonzero(run_starts(target_ranges[order])), len(order))
    senders = np.full(len(bounds) - 1, group["bundle"][0].as_py())
    return {
        "range": target_ranges[order[bounds[:-1]]],
        "bundle": senders // fan,
        "shingles": pack(hashes[order], bounds),
        "counts": pack(counts[order], bounds),
        "sender": senders,
    }


def _compute_other_sender_counts(group: pa.Table, n_ranges: int) -> Columns:
    """Return, for each sender, the nonzero counts of its shingles summed over all other senders."""
    (hashes, offsets), (counts, _) = unpack(group["shingles"], np.uint64), unpack(
        group["counts"], np.int64
    )
    codes = np.unique(hashes, return_inverse=True)[1]
    other_counts = np.bincount(codes, counts).astype(np.int64)[codes] - counts
    shared_indices = np.flatnonzero(other_counts)
    bounds = np.searchsorted(shared_indices, offsets)
    return {
        "range": group["range"].to_numpy() % n_ranges,
        "bundle": group["sender"],
        "shingles": pack(hashes[shared_indices], bounds),
        "counts": pack(other_counts[shared_indices], bounds),
    }
