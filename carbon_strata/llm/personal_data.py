"""Detect PII with regexes and a skip-chain conditional random field (Sutton and McCallum, 2004).

Regexes match fixed-format values. The CRF adds names, identifiers and secrets, which can only be
recognized from context. Its nodes are candidate words: those that start with an uppercase letter or
contain a digit. All other words are fixed as non-PII and contribute only through the candidates' features.
Chain edges connect adjacent nodes. Skip edges connect each repeated mention of a word to its first,
ignoring case and punctuation, so one informative context labels all mentions in a document consistently.
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import (
    find_sorted_indices,
    hash_cells,
    to_object_array,
    run_starts,
    splitmix64,
)
from carbon_strata.llm.ordering import hash_sample
from carbon_strata.llm.personal_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    Span,
    pattern_spans,
)
from carbon_strata.llm.random_fields import (
    Edges,
    Graph,
    RandomField,
    fit_field,
    loopy_beliefs,
)
from carbon_strata.llm.tasks import Columns, map_chunks, texts_of
from carbon_strata.llm.words import WORD, split_words

LABELS = ("other", "name", "identifier", "secret")
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
MAX_TRAINING_ROWS = 2_000

_CHAIN, _SKIP = range(2)
_ENTITY_CANDIDATE_PATTERN = r"^[^\pL\pN]*\p{Lu}|\pN"
_MIN_LINKED_KEY_LENGTH = 3
_WORD_CORE_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)


class Mentions:
    """Candidate PII mentions in a chunk of texts: the CRF ``graph`` and each text's regex spans."""

    def __init__(self, texts: pa.Array):
        self._text = cache(lambda row: texts[row].as_py())
        self._word_spans = cache(
            lambda row: np.array(
                [word.span() for word in re.finditer(WORD, texts[row].as_py())]
            )
        )
        self._words = words = split_words(texts)
        self._first_words = words.offsets
        self.patterns: list[list[Span]] = [[] for _ in range(len(texts))]
        self._pattern_kinds = np.zeros(len(words.codes), np.uint8)
        for row in np.flatnonzero(
            to_object_array(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        ):
            self.patterns[row] = pattern_spans(self._text(row))
            for span in self.patterns[row]:
                self._pattern_kinds[self._words_under(row, span)] = (
                    1 + PATTERN_KINDS.index(span.kind)
                )
        self._is_node = to_object_array(
            pc.match_substring_regex(words.distinct, _ENTITY_CANDIDATE_PATTERN)
        )[words.codes]
        self._nodes = np.flatnonzero(self._is_node)
        self.graph = self._build_graph()

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's ground-truth spans to node labels. Regex matches default to ``identifier``."""
        labels = np.where(self._pattern_kinds > 0, LABELS.index("identifier"), 0)
        for row, row_spans in enumerate(spans):
            for span in row_spans:
                labels[self._words_under(row, span)] = LABELS.index(
                    span.kind if span.kind in LABELS else "identifier"
                )
        return labels[self._nodes]

    def decode(self, tagger: RandomField, threshold: float) -> np.ndarray:
        """Predict a label for each node.

        Repetition alone is not evidence, so a label is kept only if at least one mention of the word
        also receives it without skip edges.
        """
        labels = (tagger.marginals(self.graph) > threshold).argmax(axis=1)
        if not labels.any():
            return labels
        chain_graph = self.graph._replace(edges=[self.graph.edges[_CHAIN]])
        chain_labels = (tagger.marginals(chain_graph) > threshold).argmax(axis=1)
        supported = np.zeros((len(labels), len(LABELS)), bool)
        supported[self._mention_of, chain_labels] = True
        return labels * supported[self._mention_of, labels]

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's regex spans, then its runs of other words sharing a label, ordered by kind and start."""
        spans = [list(row_spans) for row_spans in self.patterns]
        for label, kind in enumerate(LABELS[1:], 1):
            tagged = self._nodes[
                (labels == label) & (self._pattern_kinds[self._nodes] == 0)
            ]
            rows = self._words.owners[tagged]
            starts = run_starts(rows, tagged - np.arange(len(tagged)))
            for row, first, last in zip(
                rows[starts], tagged[starts], tagged[np.roll(starts, -1)]
            ):
                bounds = self._word_spans(row)
                offset = self._first_words[row]
                if match := _WORD_CORE_PATTERN.search(
                    self._text(row), bounds[first - offset, 0], bounds[last - offset, 1]
                ):
                    spans[row].append(Span(kind, *match.span()))
        return spans

    def _words_under(self, row: int, span: Span) -> slice:
        (starts, ends), offset = (
            self._word_spans(row).reshape(-1, 2).T,
            self._first_words[row],
        )
        return slice(
            offset + np.searchsorted(ends, span.start, "right"),
            offset + np.searchsorted(starts, span.end),
        )

    def _build_graph(self) -> Graph:
        words, nodes = self._words, self._nodes
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(words.distinct, r"[^\pL\pN]+", "")
        )
        word_shapes = words.distinct
        for pattern, replacement in (
            (r"\p{Ll}+", "a"),
            (r"\p{Lu}+", "A"),
            (r"\pN+", "9"),
            ("[aA9]{5,}", "X"),
        ):
            word_shapes = pc.replace_substring_regex(word_shapes, pattern, replacement)
        keys = hash_cells(normalized)
        shapes = hash_cells(word_shapes)
        rows = words.owners[nodes]

        def lookup(values: np.ndarray, offset: int) -> np.ndarray:
            positions = np.clip(nodes + offset, 0, len(words.codes) - 1)
            return values[words.codes[positions]] * (
                (positions == nodes + offset) & (words.owners[positions] == rows)
            )

        key = lookup(keys, 0)
        shape = lookup(shapes, 0)
        length = lookup(pc.utf8_length(normalized).to_numpy(), 0)
        has_digit = lookup(
            to_object_array(pc.match_substring_regex(normalized, r"\pN")), 0
        )
        prev_key = lookup(keys, -1)
        prev2_key = lookup(keys, -2)
        next_key = lookup(keys, 1)
        prev_shape = lookup(shapes, -1)

        salts = splitmix64(np.arange(len(words.counts)))
        unique_keys, first_nodes, key_ids = np.unique(
            key ^ salts[rows], return_index=True, return_inverse=True
        )
        self._mention_of = key_ids
        is_repeat = (first_nodes[key_ids] != np.arange(len(nodes))) & (
            length >= _MIN_LINKED_KEY_LENGTH
        )
        non_candidate_keys = np.sort(
            keys[words.codes[~self._is_node]] ^ salts[words.owners[~self._is_node]]
        )
        seen_as_non_candidate = (
            find_sorted_indices(non_candidate_keys, unique_keys)[key_ids] >= 0
        )

        templates = [
            (shape,),
            (key,),
            (has_digit, np.minimum(length, 8 + length // 8)),
            (has_digit, prev_key),
            (has_digit, prev2_key),
            (prev2_key, prev_key),
            (has_digit, next_key),
            (has_digit, prev_shape, is_repeat),
            (has_digit, lookup(shapes, 1)),
            (self._pattern_kinds[nodes],),
            (seen_as_non_candidate, (key == prev_key) | (key == next_key), is_repeat),
        ]
        features = np.empty((len(nodes), len(templates)), np.uint64, order="F")
        for i, template in enumerate(templates):
            features[:, i] = splitmix64(np.array([i]))
            for component in template:
                features[:, i] = splitmix64(
                    features[:, i] ^ component.astype(np.uint64)
                )
        adjacent = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(rows) == 0))
        repeats = np.flatnonzero(is_repeat)
        return Graph(
            features,
            [
                Edges(_CHAIN, adjacent, adjacent + 1),
                Edges(_SKIP, first_nodes[key_ids[repeats]], repeats),
            ],
        )


def fit_tagger(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RandomField:
    """Train the CRF tagger on passages with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

    Up to ``max_rows`` passages are sampled by hash and fitted on the driver. Kinds not in ``LABELS`` are
    treated as identifiers, and null spans are ignored. A tagger trained on empty input adds no spans.
    """
    passages = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "spans")
    sample = hash_sample(passages, F.xxhash64("text", "spans"), max_rows).toArrow()
    mentions = Mentions(sample["text"].combine_chunks())
    non_null_spans = (filter(None, row or []) for row in sample["spans"].to_pylist())
    spans = [
        [Span(**span) for span in row if None not in span.values()]
        for row in non_null_spans
    ]
    return fit_field(
        mentions.graph, mentions.labels_of(spans), (2, len(LABELS)), loopy_beliefs
    )


def find_personal_data(
    docs: DataFrame, tagger: RandomField, threshold: float = 0.8
) -> DataFrame:
    """Detect PII in one pass with no shuffle, returning ``doc_id``, ``spans`` and ``redacted`` for each row.

    ``spans`` lists the regex spans, which are always kept, followed by the CRF spans, ordered by kind
    and start. Offsets are in code points. ``redacted`` is the text with each span replaced by ``<KIND>``,
    or null if there are no spans. Null and empty texts have no spans, and long texts are not split. A word
    is tagged only if a label's marginal exceeds ``threshold``, so ties are left untagged. Rows with
    null or duplicate IDs are processed normally, and empty input returns no rows.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_chunk(chunk: pa.RecordBatch) -> Columns:
        mentions = Mentions(chunk["text"])
        spans = mentions.spans_of(mentions.decode(broadcast_tagger.value, threshold))
        redacted = [
            redact(text.as_py(), matches) if matches else None
            for text, matches in zip(chunk["text"], spans)
        ]
        return {"doc_id": chunk["doc_id"], "spans": spans, "redacted": redacted}

    return map_chunks(
        texts_of(docs), tag_chunk, f"doc_id long, {SPANS_SCHEMA}, redacted string"
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def span_digests(detections: DataFrame) -> DataFrame:
    """Return audit columns: regex span counts per kind, those spans' SHA-256, and all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )
