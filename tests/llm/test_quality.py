"""Tests for the quality classifier, including accuracy on held-out rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbon_strata.llm import queries
from carbon_strata.llm.additive_model import BoostingSettings, fit_additive_model
from carbon_strata.llm.ordering import hash_sample
from carbon_strata.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    score_documents,
)
from carbon_strata.llm.text_statistics import FEATURES, text_features
from carbon_strata.session import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.quality_model(queries.documents(spark, sample_dir), sample_dir)


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    models = [
        fit_additive_model(
            features[:3000], labels[:3000], BoostingSettings(pairs=pairs)
        )
        for pairs in (0, 1)
    ]
    base_accuracy, pair_accuracy = (
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        for model in models
    )
    assert (
        base_accuracy < 0.6
        and pair_accuracy > 0.9
        and models[1].terms[-1].features == (1, 3)
    )


def test_features_match_expected_values_regardless_of_adjacent_texts():
    features = text_features(
        pa.array(["go go", "Go go go go go 42!\n\nGo go go go go 42!", ""])
    )
    expected = {
        "capital_share": 2 / 38,
        "digit_share": 4 / 38,
        "distinct_word_share": 3 / 12,
        "top_word_share": 8 / 12,
        "stutter_share": 6 / 12,
        "repeated_trigram_share": 5 / 12,
        "repeated_line_share": 1 / 2,
        "finished_line_share": 1,
    }
    assert {
        name: features[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not features[2].any()


@pytest.mark.parametrize("size", [0, 30, 100_000])
def test_hash_sample_selects_rows_with_lowest_hashes(spark, size):
    df, hash_col = spark.range(size), F.xxhash64("id")
    assert_rows(hash_sample(df, hash_col, 50), df.orderBy(hash_col).take(50))


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_pdf = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.85

    labels_df.where(~is_held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.documents(spark, sample_dir)
    assert_rows(
        score_documents(docs, queries.quality_model(docs, str(tmp_path))),
        scores_df.drop("held_out").collect(),
    )


def test_score_depends_only_on_text_and_determines_filtering(spark, model, rows):
    docs = create_corpus_df(spark, rows)
    scores = [
        float(model.probabilities(text_features(pa.array([text or ""])))[0])
        for _, text, _ in rows
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert_rows(
        score_documents(docs, model),
        [(row[0], score, int(score >= 0.5)) for row, score in zip(rows, scores)],
    )
    accepted = [row for row, score in zip(rows, scores) if score >= 0.5]
    assert_rows(
        drop_low_quality(docs, model), create_corpus_df(spark, accepted).collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(4, None), (None, 0), (99, 0)], 1 / 2),
        ([(4, 1), (4, 0), (5, 0)], 1 / 5),
    ],
)
def test_scores_fall_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, labels, score
):
    labels_df = create_local_df(
        spark,
        [dict(zip(("doc_id", "quality"), row)) for row in labels],
        "doc_id long, quality int",
    )
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    scores_df = score_documents(docs, fit_quality_model(docs, labels_df))
    assert_rows(
        scores_df.select("score", "predicted").distinct(), [(score, int(score >= 0.5))]
    )
