"""Split a chunk of texts into words, so that each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carbon_strata.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    unpack,
)

WORD = r"[^\x20\x09-\x0D]+"
MAX_CACHED_WORDS = 400_000


class Words(NamedTuple):
    """The dictionary-encoded words of a chunk of texts, in order. Words are delimited by ASCII whitespace."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's words, followed by the end offset of the last text."""
        return lengths_to_offsets(self.counts)


def split_words(texts: pa.Array) -> Words:
    """Return the distinct words, each word's dictionary code and text index, and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    doc_indices = lengths_to_segment_ids(parts.value_lengths().to_numpy())[non_empty]
    return Words(
        encoded.dictionary,
        codes[non_empty],
        doc_indices,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def split_at(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each byte ``find_boundaries`` flags. Return the parts and per-text offsets."""
    content, offsets = unpack(texts)
    is_boundary = np.append(find_boundaries(content), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return pack(content, bounds, pa.string()), np.searchsorted(bounds, offsets)


class WordCache:
    """Applies a function once per distinct word and caches the first words seen, which tend to be the most frequent."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHED_WORDS
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        self._words, self._values = (
            encoded.dictionary[: self._capacity],
            values[: self._capacity],
        )
        return values.take(encoded.indices[n_cached:])
