"""Language-agnostic, document-level text features, computed one chunk at a time."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carbon_strata.llm.arrays import (
    to_object_array,
    lengths_to_segment_ids,
    run_starts,
    splitmix64,
)
from carbon_strata.llm.words import split_words

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "stop", "symbol", "other")
FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
_CLASS_OF_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "symbol",
    "S": "symbol",
}
_UNCLASSIFIED = len(CHARACTER_CLASSES)
_KEY_BITS = np.uint64(48)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for an empty text."""
    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    non_empty = pc.binary_length(trimmed).to_numpy() > 0
    line_doc_idx = lengths_to_segment_ids(lines.value_lengths().to_numpy())[non_empty]
    trimmed = trimmed.filter(non_empty)

    def sum_per_doc(
        doc_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts))

    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(sum_per_doc(line_doc_idx), 1)
    lengths = pc.utf8_length(words.distinct).to_numpy().astype(float)[words.codes]
    mean_length = sum_per_doc(words.owners, lengths) / n_words
    word_doc_idx, word_counts = _count_keys_per_segment(words.owners, words.codes)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, word_doc_idx, word_counts)
    codes = words.codes.astype(np.uint64)
    in_same_doc = words.owners[2:] == words.owners[:-2]
    trigrams = splitmix64(
        splitmix64(codes[:-2] << np.uint64(32) | codes[1:-1]) + codes[2:]
    ) >> (np.uint64(64) - _KEY_BITS)
    trigram_doc_idx, trigram_counts = _count_keys_per_segment(
        words.owners[2:][in_same_doc], trigrams[in_same_doc]
    )
    distinct_line_doc_idx, line_counts = _count_keys_per_segment(
        line_doc_idx, trimmed.dictionary_encode().indices.to_numpy()
    )
    has_terminal_punct = pc.is_in(
        pc.utf8_slice_codeunits(trimmed, -1), pa.array(list('.?!"。'))
    )
    return np.column_stack(
        [
            _character_shares(texts),
            np.log1p(words.counts),
            mean_length,
            np.sqrt(
                np.maximum(
                    sum_per_doc(words.owners, lengths**2) / n_words - mean_length**2, 0
                )
            ),
            sum_per_doc(words.owners, lengths <= 3) / n_words,
            sum_per_doc(word_doc_idx) / n_words,
            top_counts / n_words,
            sum_per_doc(words.owners, ~run_starts(words.owners, words.codes)) / n_words,
            sum_per_doc(trigram_doc_idx, trigram_counts - 1) / n_words,
            np.log1p(words.counts / n_lines),
            sum_per_doc(distinct_line_doc_idx, line_counts - 1) / n_lines,
            sum_per_doc(line_doc_idx, has_terminal_punct.to_numpy(zero_copy_only=False))
            / n_lines,
        ]
    )


def _count_keys_per_segment(
    segment_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment id and occurrence count of each distinct (segment, key) pair."""
    pairs, counts = np.unique(
        segment_ids.astype(np.uint64) << _KEY_BITS | keys.astype(np.uint64),
        return_counts=True,
    )
    return (pairs >> _KEY_BITS).astype(np.int64), counts


@cache
def _class_table() -> np.ndarray:
    """Return the lazily populated lookup table from code point to character class."""
    return np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)


def _classify(character: str) -> int:
    category = unicodedata.category(character)
    name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(
        "space" if character.isspace() else "stop" if character in ".,;:。，" else name
    )


def _character_shares(texts: pa.Array) -> np.ndarray:
    lookup = _class_table()
    shares = np.zeros((len(texts), len(CHARACTER_CLASSES)))
    for row, text in enumerate(to_object_array(texts)):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = lookup.take(code_points)
        if classes.max(initial=0) == _UNCLASSIFIED:
            unclassified = np.unique(code_points[classes == _UNCLASSIFIED])
            lookup[unclassified] = [
                _classify(chr(code_point)) for code_point in unclassified
            ]
            classes = lookup.take(code_points)
        shares[row] = np.bincount(classes, minlength=len(CHARACTER_CLASSES)) / max(
            len(code_points), 1
        )
    return shares
