"""Pack documents into training sequences with little padding and few document splits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import lengths_to_segment_ids, pack, concat_ranges, unpack
from carbon_strata.llm.cutting_stock import plan_slots
from carbon_strata.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, widen_to_uint32
from carbon_strata.llm.ordering import with_exclusive_prefix_sum
from carbon_strata.llm.tasks import Columns, map_chunks, stage, texts_of
from carbon_strata.session import create_local_df

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, address long, side_by_side long"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    max_padding: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset``, and the token ``ids`` as little-endian
    uint32. Sequences are numbered from 0 and filled contiguously from offset 0.

    Each document is split into full-length sequences and a remainder. Only the histogram of piece lengths
    is collected to the driver, where a cutting-stock plan decides which lengths share a sequence. Pieces of
    each length are assigned to the plan's slots in shuffled order. The padding fraction is at most
    ``max_padding`` in every sequence but the last; pieces that fit no such pattern are split once more.

    Null or empty text encodes to just the end token. Each row is treated as a document, so duplicates
    are packed once per occurrence, and null IDs are preserved. Empty input returns no rows. The result
    is independent of the input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = stage(_encode_and_split(docs, encoder, capacity))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = [slot._asdict() for slot in plan_slots(histogram, capacity, max_padding)]

    hashed = pieces.withColumn("draw", F.xxhash64("doc_id", "start", F.lit(seed)))
    ranked = with_exclusive_prefix_sum(
        hashed, ["length"], ["draw", "doc_id", "doc_tokens", "ids"], F.lit(1), "rank"
    )
    assigned = ranked.join(
        F.broadcast(create_local_df(docs.sparkSession, plan, _SLOTS_SCHEMA)), "length"
    )
    assigned = assigned.where("first_rank <= rank AND rank < end_rank").withColumn(
        "nth", F.expr("rank - first_rank")
    )
    address = F.expr(
        f"address + nth DIV side_by_side * {capacity} + nth % side_by_side * length"
    )
    placements = assigned.select(
        "doc_id", "start", "doc_tokens", "ids", address.alias("address")
    )
    dtype = encoder.dtype
    return map_chunks(
        placements,
        lambda chunk: _split_at_sequence_boundaries(chunk, dtype, capacity),
        PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, ``n_tokens``, and ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _encode_and_split(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        token_ids, offsets = unpack(
            broadcast_encoder.value.encode(chunk["text"]), broadcast_encoder.value.dtype
        )
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        row_indices = lengths_to_segment_ids(n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        bounds = np.append(offsets[row_indices] + starts, len(token_ids))
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": n_tokens[row_indices],
            "ids": pack(token_ids, bounds),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(texts_of(docs), encode_chunk, schema, limit=ENCODING_CHUNK_BYTES)


def _split_at_sequence_boundaries(
    chunk: pa.RecordBatch, dtype: np.dtype, capacity: int
) -> Columns:
    token_ids, offsets = unpack(widen_to_uint32(chunk["ids"], dtype), "<u4")
    addresses = chunk["address"].to_numpy()
    remaining_capacity = capacity - addresses % capacity
    n_pieces = 1 + (np.diff(offsets) > remaining_capacity)
    row_indices = lengths_to_segment_ids(n_pieces)
    split_offsets = (
        concat_ranges(np.zeros_like(n_pieces), n_pieces)
        * remaining_capacity[row_indices]
    )
    bounds = np.append(offsets[row_indices] + split_offsets, len(token_ids))
    sequence_ids, sequence_offsets = np.divmod(
        addresses[row_indices] + split_offsets, capacity
    )
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": chunk["start"].to_numpy()[row_indices] + split_offsets,
        "length": np.diff(bounds),
        "doc_tokens": chunk["doc_tokens"].take(row_indices),
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
        "ids": pack(token_ids, bounds),
    }
