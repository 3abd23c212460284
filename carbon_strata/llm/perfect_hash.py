"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two keys. Each bucket stores a pilot (displacement value) that maps
its keys to collision-free slots, so n keys fill exactly n slots and a lookup reads a single pilot.
A negative pilot encodes the slot directly.
"""

import numpy as np

from carbon_strata.llm.arrays import lengths_to_offsets, splitmix64

PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of ``n_keys`` keys."""
    return n_keys // 2 + 1


def buckets_of(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (hashes % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slots_of(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its pilot. A key that is not in the table maps to another key's slot."""
    displaced = splitmix64(hashes ^ splitmix64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct 64-bit hashes, largest buckets first, vectorized over buckets of equal size."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = buckets_of(hashes, n_keys)
    hashes_by_bucket = hashes[np.argsort(buckets)]
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(n_keys, bool)
    slot_keys = np.zeros(n_keys, np.uint64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pilot = np.zeros(1, PILOT)
        while len(pending):
            bucket_keys = np.sort(
                hashes_by_bucket[offsets[pending, None] + np.arange(size)]
            )
            slots = slots_of(bucket_keys, pilot, n_keys)
            slot_keys[slots] = bucket_keys
            collision_free = ((slot_keys[slots] == bucket_keys) & ~occupied[slots]).all(
                axis=1
            )
            pilots[pending[collision_free]] = pilot
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
