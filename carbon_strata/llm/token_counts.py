"""Count SentencePiece tokens with a Viterbi search, without materializing the tokens.

An Aho-Corasick automaton finds vocabulary matches, and dynamic programming tracks the best score
and piece count at each character. This is equivalent to unigram tokenization. The same search
works for BPE when restricted to adjacent pieces that BPE merging would keep separate, because
exactly one segmentation consists of such pairs (Berglund and van der Merwe, 2023).
"""

import math
import re
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from carbon_strata.llm.arrays import to_object_array, lengths_to_offsets
from carbon_strata.llm.tasks import Columns, map_chunks, texts_of
from carbon_strata.llm.words import WordCache, split_at

SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to give the score of an unknown character.
UNKNOWN_PENALTY = 10.0
_FUSES = 0
_PAIR_CACHE_SIZE = 1 << 18
_COUNTS = ("n_tokens", "n_unigram_tokens")


class TokenCounter:
    """Counts tokens using the vocabulary of a unigram or BPE SentencePiece model.

    Ties between unigram paths go to the longest last piece, and scores are summed in double precision.
    Ties between BPE merges go to the leftmost. With byte fallback, an out-of-vocabulary character counts
    as one token per UTF-8 byte; otherwise consecutive ones count as a single unknown token.
    """

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        model = ModelProto.FromString(self._model)
        types = ModelProto.SentencePiece
        model_type = model.trainer_spec.model_type
        present_types = {entry.type for entry in model.pieces}
        self._merges = model_type == TrainerSpec.BPE and present_types.isdisjoint(
            {types.USER_DEFINED, types.UNUSED}
        )
        if model_type != TrainerSpec.UNIGRAM and not self._merges:
            raise ValueError(
                f"{path} is neither a unigram model nor BPE without user-defined and unused pieces"
            )
        self.scores = {
            entry.piece.replace(SPACE_MARKER, " "): entry.score
            for entry in model.pieces
            if entry.type in (types.NORMAL, types.USER_DEFINED)
        }
        self._byte_fallback = types.BYTE in present_types
        self._unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._pieces_span_words = any(
            re.search("[^ ] ", piece) for piece in self.scores
        )

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's ``n_tokens`` (the model's own algorithm) and ``n_unigram_tokens`` (best-scoring path)."""
        normalized = pa.array(
            map(self._normalizer.normalize, to_object_array(texts)), pa.string()
        )
        normalized = pc.replace_substring(normalized, SPACE_MARKER, " ")
        if self._pieces_span_words:
            counts, word_offsets = self._count_each(normalized), np.arange(
                len(normalized) + 1
            )
        else:
            words, word_offsets = split_at(normalized, _word_ends)
            counts = self._memo(words)
        return {
            name: np.diff(
                lengths_to_offsets(counts.field(name).to_numpy())[word_offsets]
            )
            for name in _COUNTS
        }

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_each)

    @cached_property
    def _merged_tail(self) -> Callable[[str], int]:
        return lru_cache(_PAIR_CACHE_SIZE)(
            partial(_last_merged_piece_length, self.scores)
        )

    def _count_each(self, words: pa.Array) -> pa.Array:
        words = to_object_array(words)
        self._add_unknown(set("".join(words)))
        n_unigram = [self._viterbi(word) for word in words]
        n_tokens = (
            [self._viterbi(word, self._merged_tail) for word in words]
            if self._merges
            else n_unigram
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()) for counts in (n_tokens, n_unigram)], _COUNTS
        )

    def _add_unknown(self, characters: set[str]) -> None:
        """Add any out-of-vocabulary characters to the automaton."""
        for character in characters:
            if character not in self._automaton:
                cost = (
                    len(character.replace(" ", SPACE_MARKER).encode())
                    if self._byte_fallback
                    else _FUSES
                )
                self._automaton.add_word(character, (1, self._unknown_score, cost))
        self._automaton.make_automaton()

    def _viterbi(
        self, word: str, last_piece_length: Callable[[str], int] | None = None
    ) -> int:
        """Count the tokens on the best path. With ``last_piece_length``, adjacent pieces must be a valid BPE pair.

        Matches are ordered by end position, longest first, so a path is replaced only by a strictly better one.
        """
        # One entry per character, plus a sentinel at index -1 for the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        n_tokens = [0] * len(best_scores)
        last_size = [0] * len(best_scores)
        last_cost = [1] * len(best_scores)
        for end, (size, score, cost) in self._automaton.iter(word):
            prev_end = end - size
            score += best_scores[prev_end]
            if score <= best_scores[end]:
                continue
            if (
                last_piece_length
                and last_piece_length(
                    word[prev_end + 1 - last_size[prev_end] : end + 1]
                )
                != size
            ):
                continue
            n_tokens[end] = n_tokens[prev_end] + (cost or last_cost[prev_end] != _FUSES)
            best_scores[end], last_size[end], last_cost[end] = score, size, cost
        return n_tokens[len(word) - 1]


def _last_merged_piece_length(scores: dict[str, float], text: str) -> int:
    """Apply all possible BPE merges to a short text, highest score first, and return the last piece's length."""
    pieces = list(text)
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(pieces)
        ]
        if (best_score := max(merge_scores, default=-math.inf)) == -math.inf:
            return len(pieces[-1])
        merge_idx = merge_scores.index(best_score)
        pieces[merge_idx] += pieces.pop(merge_idx + 1)


def _word_ends(content: np.ndarray) -> np.ndarray:
    is_boundary = content == ord(" ")
    is_boundary[1:] &= content[:-1] != ord(" ")
    return is_boundary


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_tokens`` and ``n_unigram_tokens`` per row, in one pass with no shuffle.

    ``n_tokens`` is the length of the tokenizer's own encoding. ``n_unigram_tokens`` is the length of the
    best-scoring segmentation, which differs only for BPE models.

    Null and empty texts have zero tokens, long texts are not truncated, and rows with null or duplicate
    ids are counted normally. Other columns are ignored, and an empty corpus returns no rows.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model_path))

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        return {
            "doc_id": chunk["doc_id"],
            "n_chars": pc.utf8_length(texts),
            **counter.value.count(texts),
        }

    return map_chunks(
        texts_of(docs),
        count_chunk,
        "doc_id long, n_chars long, n_tokens long, n_unigram_tokens long",
    )
