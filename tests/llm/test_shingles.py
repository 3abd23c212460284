"""Tests that shingle frequencies are exact and group sizes are bounded for any number of relay stages."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbon_strata.llm import relay, shingles, tasks
from carbon_strata.llm.shingles import HASH_BITS, shingle_sets
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text

ANY_OVERLAP_THRESHOLD = Fraction(1, 10**6)
HOT_PASSAGE_ROWS = [
    (doc_id, f"{generate_text(doc_id % 70, 20)} {generate_text(1000, 10)}")
    for doc_id in range(100, 300)
]


def text_bytes(rows: list[tuple]) -> int:
    return sum(len((text or "").encode()) for _, text, *_ in rows)


@pytest.mark.parametrize(
    "fan_out", [8, 3, 2], ids=["no relay", "one relay", "two relays"]
)
def test_shared_shingles_are_ordered_by_global_frequency(spark, tmp_path, fan_out):
    rows = [*EDGE_CASE_ROWS, *HOT_PASSAGE_ROWS]
    doc_words = [(text or "").encode().lower().split() for _, text, *_ in rows]
    doc_ngrams = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    counts = Counter(shingle for ngrams in doc_ngrams for shingle in ngrams)
    expected = [
        (
            doc_id,
            len(ngrams),
            str(
                sorted(
                    int(6 * math.log2(counts[shingle]))
                    for shingle in ngrams
                    if counts[shingle] > 1
                )
            ),
        )
        for (doc_id, *_), ngrams in zip(rows, doc_ngrams)
    ]

    docs = create_corpus_df(spark, rows).repartition(8)
    actual = shingle_sets(
        docs,
        5,
        ANY_OVERLAP_THRESHOLD,
        str(tmp_path),
        math.ceil(text_bytes(rows) / 7),
        fan_out,
    ).collect()
    freq_buckets = [
        (np.frombuffer(row.tokens, np.int64) >> HASH_BITS).tolist() for row in actual
    ]
    assert_rows(
        [
            (row.doc_id, row.n_shingles, str(buckets))
            for row, buckets in zip(actual, freq_buckets)
        ],
        expected,
    )


def test_group_sizes_are_bounded_when_all_chunks_share_a_passage(
    spark, tmp_path, monkeypatch
):
    n_chunks, captured_dfs = 25, []

    def spy_map_groups(df, *args):
        captured_dfs.append(df)
        return tasks.map_groups(df, *args)

    monkeypatch.setattr(relay, "map_groups", spy_map_groups)
    monkeypatch.setattr(shingles, "map_groups", spy_map_groups)
    docs = create_corpus_df(spark, HOT_PASSAGE_ROWS).repartition(n_chunks)
    shingle_sets(
        docs,
        5,
        ANY_OVERLAP_THRESHOLD,
        str(tmp_path),
        math.ceil(text_bytes(HOT_PASSAGE_ROWS) / n_chunks),
        fan_out=5,
    )
    max_group_sizes = [
        df.groupBy(relay.GROUP).count().agg(F.max("count")).first()[0]
        for df in captured_dfs[:-1]
    ]
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 0.7 * n_chunks
