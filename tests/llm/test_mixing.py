"""Tests for source mixing: targets are checked against hand-computed values, the schedule against the documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from carbon_strata.llm.mixing import cyclic_weights, golden_step, mix_sources, resample
from carbon_strata.session import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import create_corpus_df, generate_text

SOURCE_DOC_COUNTS = {"B": 1, "a": 3, "c": 60, None: 36}
SKEWED_ROWS = [
    (100 * i + n, generate_text(n, 50), source)
    for i, source in enumerate(SOURCE_DOC_COUNTS)
    for n in range(SOURCE_DOC_COUNTS[source])
]


def test_each_source_meets_its_target_word_count(spark, rows):
    docs = create_corpus_df(spark, rows)
    mixed_rows = mix_sources(docs, cyclic_weights(docs)).documents.collect()
    sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert_rows([(row.doc_id, row.size, row.source) for row in mixed_rows], sizes)
    assert all(0 <= row.taken <= 3 * row.size for row in mixed_rows)
    targets = {row.source: row.target for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(sum(size for _, size, _ in sizes))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in mixed_rows if row.source == source) - target)
            <= 0.5
        )


def test_redistributes_small_source_shortfall_and_interleaves_sources_evenly(spark):
    docs = create_corpus_df(spark, SKEWED_ROWS)
    mix = mix_sources(docs, cyclic_weights(docs), block_words=20)
    # Of 5,000 words, the first two sources are capped at 150 and 450; the other two split the remainder 3:1.
    targets = {"B": 150.0, "a": 450.0, "c": 3300.0, None: 1100.0}
    assert dict(
        mix.documents.select("source", "target").distinct().collect()
    ) == pytest.approx(targets)

    slots, words_read = defaultdict(list), Counter()
    for segment in mix.schedule.orderBy("slot", "offset").collect():
        assert (segment.offset, segment.start) == (
            len(slots[segment.slot]),
            words_read[segment.doc_id, segment.epoch],
        )
        slots[segment.slot] += [segment.source] * segment.length
        words_read[segment.doc_id, segment.epoch] += segment.length
    assert (
        sorted(slots) == list(range(len(slots)))
        and sum(len(slot) < 20 for slot in slots.values()) == 2
    )
    for source in targets:
        running_counts = np.cumsum([slot[0] == source for slot in slots.values()])
        assert (
            np.abs(
                running_counts
                - running_counts[-1] * np.arange(1, len(slots) + 1) / len(slots)
            ).max()
            < 2.5
        )

    resampled_df = resample(docs, mix)
    assert resampled_df.columns == docs.columns
    assert dict(resampled_df.groupBy("source").count().collect()) == {
        "B": 3,
        "a": 9,
        "c": 66,
        None: 22,
    }
    reordered_mix = mix_sources(
        create_corpus_df(spark, SKEWED_ROWS[::-1]).coalesce(1),
        cyclic_weights(docs),
        block_words=20,
    )
    assert_rows(reordered_mix.schedule, mix.schedule.collect())


@pytest.mark.parametrize("doc_id", [7, None])
def test_document_in_multiple_sources_is_resampled_by_each_source_weight(spark, doc_id):
    docs = create_corpus_df(
        spark,
        [
            (doc_id, generate_text(1, 10), source)
            for source in ("a", "b", None)
            for _ in range(4)
        ],
    )
    resampled_df = resample(docs, mix_sources(docs, cyclic_weights(docs)))
    assert dict(resampled_df.groupBy("source").count().collect()) == {
        "a": 2,
        "b": 4,
        None: 6,
    }


def test_source_without_weight_is_excluded_even_when_others_are_exhausted(spark):
    weights_df = create_local_df(
        spark,
        [{"source": "a", "weight": 0.5}, {"source": "c"}],
        "source string, weight double",
    )
    totals_df = (
        mix_sources(create_corpus_df(spark, SKEWED_ROWS), weights_df)
        .documents.groupBy("source")
        .sum("taken")
    )
    assert dict(totals_df.collect()) == {"B": 0, "a": 450, "c": 0, None: 0}


def test_golden_step_is_coprime_with_point_count():
    assert all(
        np.gcd(golden_step(n_points), n_points) == 1
        for n_points in [*range(1, 300), 30_030, 10**12]
    )
