"""Queries that run the corpus operators on a data directory's standard tables: ``documents`` and ``labels``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.llm.additive_model import AdditiveModel
from carbon_strata.llm.encoding import Encoder, tokenizer_file
from carbon_strata.llm.exact_dedup import find_exact_duplicates
from carbon_strata.llm.jaccard_join import jaccard_groups
from carbon_strata.llm.mixing import cyclic_weights, mix_sources
from carbon_strata.llm.packing import pack_documents
from carbon_strata.llm.quality import fit_quality_model, is_held_out, score_documents
from carbon_strata.llm.token_counts import count_tokens
from carbon_strata.llm.token_store import TokenStore, write_token_store
from carbon_strata.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_END_ID = 1
STORE_END_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on the data directory's labels, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality_model(docs, labels.where(~is_held_out()))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack a corpus into sequences of 2048 byte-level tokens and add a checksum of each piece's token IDs."""
    pieces = pack_documents(
        docs, Encoder(tokenizer_file(BYTE_TOKENIZER), PACKING_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens under both the tokenizer's encoding and the best-scoring unigram segmentation."""
    return count_tokens(documents(spark, data_dir), tokenizer_file(PIECE_VOCABULARY))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = documents(spark, data_dir)
    scores = score_documents(docs, quality_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_store_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a new token store and read each document's entry back by key."""
    docs = documents(spark, data_dir)
    path = new_scratch_path(spark, "token-store")
    write_token_store(docs, path, Encoder(tokenizer_file(BYTE_TOKENIZER), STORE_END_ID))
    return (
        TokenStore.open(path)
        .fetch(docs)
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_groups(documents(spark, data_dir)).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    docs = documents(spark, data_dir)
    return mix_sources(docs, cyclic_weights(docs)).documents.drop("text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_duplicates(documents(spark, data_dir)).drop("text_hash")
