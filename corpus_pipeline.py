"""Pipeline that filters, deduplicates, mixes and packs a raw corpus into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables. All
but the last preserve the columns of ``docs``, including any extra ones. Every stage treats null text as
empty, processes long text without truncation, and returns an empty result for an empty corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.llm.exact_dedup import drop_copies
from carbon_strata.llm.jaccard_join import drop_near_copies
from carbon_strata.llm.mixing import cyclic_weights, mix_sources, resample
from carbon_strata.llm.quality import drop_low_quality
from carbon_strata.llm.queries import documents, packed_pieces, quality_model
from carbon_strata.llm.tasks import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Identical texts get the same prediction. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id (nulls last)."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group (nulls last). All blank texts are kept."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) rows to match source weights that cycle through 1, 2 and 3.

    Repeated rows keep their id. The null source sorts last, and rows with no words are dropped.
    """
    return resample(docs, mix_sources(docs, cyclic_weights(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, even those with duplicate or null ids, into 2048-token sequences and return the segments."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read."""
    docs = documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
