"""Tests for packing plans against known optima and packed sequences against their source documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_strata.llm import queries
from carbon_strata.llm.cutting_stock import plan_slots, solve_relaxation
from carbon_strata.llm.packing import assemble_sequences
from tests.compare import assert_rows
from tests.llm.corpora import checksum, create_corpus_df, token_ids


def test_column_generation_finds_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, usage = solve_relaxation(sizes, demand, 100)
    assert usage.sum() == pytest.approx(452.25) and (patterns @ sizes <= 100).all()
    np.testing.assert_allclose(usage @ patterns, demand)


def test_complementary_lengths_share_a_sequence_at_scale():
    n_pieces = 10**11
    slots = plan_slots({1504: n_pieces, 544: n_pieces, 1024: 2 * n_pieces}, 2048, 0.02)
    assert {
        (slot.length, slot.address % 2048, slot.side_by_side)
        for slot in slots
        if slot.first_rank == 0
    } == {
        (1504, 0, 1),
        (544, 1504, 1),
        (1024, 0, 2),
    }


@settings(max_examples=60, deadline=None, database=None)
@given(capacity=st.sampled_from([1, 7, 300, 2048]), data=st.data())
def test_plan_places_each_piece_once_with_no_gaps_and_bounded_padding(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 40), max_size=25)
    )
    slots = plan_slots(histogram, capacity, 0.02)
    placements = sorted(
        (
            slot.address
            + n // slot.side_by_side * capacity
            + n % slot.side_by_side * slot.length,
            slot.length,
            rank,
        )
        for slot in slots
        for n, rank in enumerate(range(slot.first_rank, slot.end_rank))
    )
    pieces = [
        (length, rank) for length, count in histogram.items() for rank in range(count)
    ]
    assert sorted(piece[1:] for piece in placements) == sorted(pieces)
    end = 0
    for address, length, _ in placements:
        assert (
            address == end
            or address % capacity == 0
            and 0 < address - end <= 0.02 * capacity
        )
        end = address + length


def test_sequences_contain_every_input_token_exactly_once(spark, rows):
    packed_df = queries.packed_pieces(create_corpus_df(spark, rows))
    actual, sequences = Counter(), defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), checksum(ids))
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    documents = [(doc_id, token_ids(text, 1)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in documents
        for entry in enumerate(ids)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        2007 <= len(sequences[sequence_id]) <= 2048
        for sequence_id in range(len(sequences) - 1)
    )

    assembled = assemble_sequences(packed_df, pad_id=9).collect()
    padded = {
        sequence_id: ids + [9] * (2048 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == padded


def test_packing_limits_extra_splits_and_is_independent_of_partitioning(
    spark, sample_dir, sample_rows
):
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.1 * len(sample_rows)
    assert_rows(
        queries.packed_pieces(create_corpus_df(spark, sample_rows[::-1])).drop("ids"),
        pieces,
    )
