"""Score document quality with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from carbon_strata.llm.arrays import pack, unpack
from carbon_strata.llm.ordering import hash_sample
from carbon_strata.llm.tasks import (
    Columns,
    chunks,
    map_chunks,
    prepare_workers,
    texts_of,
)
from carbon_strata.llm.text_statistics import FEATURES, text_features

MAX_TRAINING_ROWS = 40_000
QUALITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return a predicate selecting the third of document IDs held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a model on text features only. ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1).

    Up to ``max_rows`` labelled documents are sampled by ID hash. Features are extracted on the executors
    and the model is fitted on the driver. Null labels and labels with no matching document are ignored.
    Conflicting labels for an ID resolve to the minimum, and rows are deduplicated. With no training
    data, every score is 0.5.
    """
    grouped = labels.where(F.col("quality").cast("int").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    matched = grouped.agg(F.min("quality").cast("int").alias("label")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = hash_sample(matched, F.xxhash64("doc_id"), max_rows)

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        features = pack(
            text_features(chunk["text"]).ravel(),
            len(FEATURES) * np.arange(len(chunk) + 1),
        )
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": features,
        }

    examples = texts_of(docs).join(F.broadcast(sampled_labels), "doc_id")
    featurized = map_chunks(
        examples, extract_features, "doc_id long, label int, features binary"
    ).distinct()
    sample = (
        featurized.orderBy(F.xxhash64("doc_id"), "features").limit(max_rows).toArrow()
    )
    feature_matrix = unpack(sample["features"], np.float64)[0].reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), settings)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the ``predicted`` label for each row, in one pass with no shuffle.

    Null text is scored as empty text, and long text is not truncated. A score of exactly 0.5 predicts 1.
    Rows with null or duplicate IDs are scored normally, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return docs.where(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: AdditiveModel) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(text_features(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    return quality_score(F.coalesce(F.col("text").cast("string"), F.lit("")))
