"""Tests for document fingerprints against the exact generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbon_strata.llm import fingerprints
from carbon_strata.llm.fingerprints import fingerprint_documents, estimate_similarity
from tests.compare import assert_rows
from tests.llm.corpora import create_corpus_df


def test_same_bag_of_words_produces_same_fingerprint(spark, rows):
    results = fingerprint_documents(
        create_corpus_df(spark, rows), ["doc_id", "text", "weight"]
    ).collect()
    assert_rows([row[:2] for row in results], [row[:2] for row in rows])
    word_counts = [
        frozenset(Counter((row.text or "").lower().encode().split()).items())
        for row in results
    ]
    signatures = [row.fingerprint for row in results]
    assert (
        len(set(zip(word_counts, signatures)))
        == len(set(word_counts))
        <= 1.05 * len(set(signatures))
    )
    assert all(len(signature) == 256 for signature in signatures)


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    weights = [
        ([1, 1], [1, 0]),
        ([10, 1], [1, 10]),
        ([3], [4]),
        ([1] * 90, [1] * 30 + [2] * 30 + [0] * 30),
        ([1], [0]),
    ]
    rows = [
        (
            1000 * case + trial,
            " ".join(f"w{trial}_{word} " * count for word, count in enumerate(counts)),
            side,
        )
        for case, pair in enumerate(weights)
        for side, counts in zip("ab", pair)
        for trial in range(200)
    ]
    fingerprints_df = fingerprint_documents(
        create_corpus_df(spark, rows), ["doc_id", "source"]
    )
    pairs_df = (
        fingerprints_df.groupBy("doc_id")
        .pivot("source", ["a", "b"])
        .agg(F.first("fingerprint"))
    )
    rates_df = pairs_df.groupBy(F.expr("doc_id DIV 1000")).agg(
        F.avg(estimate_similarity(F.col("a"), F.col("b")))
    )
    expected = [np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in weights]
    assert dict(rates_df.collect()) == pytest.approx(
        dict(enumerate(expected)), abs=0.015
    )


def test_term_pruning_preserves_fingerprints_and_plan_has_no_python_udfs(
    spark, sample_rows, monkeypatch, capsys
):
    docs = create_corpus_df(spark, sample_rows)
    pruned_df = fingerprint_documents(docs, samples=16)
    monkeypatch.setattr(fingerprints, "_HOPELESS_SCORE", 10**9)
    assert_rows(pruned_df, fingerprint_documents(docs, samples=16).collect())
    pruned_df.explain()
    plan = capsys.readouterr().out
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]
