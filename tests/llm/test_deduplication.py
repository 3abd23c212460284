"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from carbon_strata.llm import jaccard_join
from carbon_strata.llm.components import connected_components
from carbon_strata.llm.exact_dedup import (
    BucketDirectory,
    TextIndex,
    drop_copies,
    find_exact_duplicates,
)
from carbon_strata.llm.jaccard_join import drop_near_copies, jaccard_groups
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text


def expected_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups, results = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for content, members in groups.items():
        ids = [member[-1] for member in sorted(members, key=lambda member: member[:3])]
        digest = hashlib.sha256(content).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


def expected_near_dedup(
    rows: list[tuple], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    ngram_sets, (numerator, denominator) = [], Fraction(threshold).as_integer_ratio()
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        ngram_sets.append(
            {
                b" ".join(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbours = [set() for _ in rows]
    for i, a in enumerate(ngram_sets):
        for j, b in enumerate(ngram_sets[:i]):
            if (overlap := len(a & b)) and overlap * denominator >= numerator * (
                len(a) + len(b) - overlap
            ):
                neighbours[i].add(j)
                neighbours[j].add(i)
    results = []
    for i, (doc_id, *_) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[j] for j in frontier)) - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        results.append((doc_id, len(ngram_sets[i]), component_id, len(neighbours[i])))
    return results


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Randomly edit earlier texts to build near-duplicate chains with similarities on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, size).split()
        for n, size in enumerate([8, 20, 60, 60, 150])
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 3)] = rng.choices(
                ["x", "y", "Z"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_exact_duplicates_match_brute_force(spark, rows):
    assert_rows(
        find_exact_duplicates(create_corpus_df(spark, rows), bucket_bytes=200_000).drop(
            "text_hash"
        ),
        expected_exact_dedup(rows),
    )


def test_one_partition_can_process_multiple_buckets(
    spark, sample_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("carbon_strata.llm.exact_dedup.MAX_OWNERS", 3)
    index = TextIndex(spark, str(tmp_path), bucket_bytes=200_000)
    assert_rows(
        index.add(create_corpus_df(spark, sample_rows)).drop("text_hash"),
        expected_exact_dedup(sample_rows),
    )
    partition_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("write-*/bucket=*/part-*")
    ]
    assert len(partition_ids) == len(index.buckets()) > len(set(partition_ids)) == 3


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    rows = [
        (doc_id, f"text {doc_id % 40}" + " " * (doc_id % 3)) for doc_id in range(150)
    ]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=1, key_bits=2)
    assert_rows(
        index.add(create_corpus_df(spark, rows)).drop("text_hash"),
        expected_exact_dedup(rows),
    )
    assert sorted(index.buckets()) == [0b100, 0b101, 0b110, 0b111]


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory, snapshots = BucketDirectory(), []
    for bucket in (0b1, 0b11, 0b10):
        directory.split(np.array([bucket]))
        snapshots.append(directory.slots.tolist())
    assert snapshots == [[2, 3], [2, 2, 6, 7], [4, 5, 6, 7]]
    assert BucketDirectory([7, 2, 6]).slots.tolist() == snapshots[1]


def test_index_deduplicates_incrementally_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def add_batch(rows: list[tuple]) -> tuple[list, dict]:
        index = TextIndex(spark, str(tmp_path), bucket_bytes=3_000)
        return (
            index.add(create_corpus_df(spark, rows)).drop("text_hash").collect(),
            index.buckets(),
        )

    batch1 = [(n, generate_text(n)) for n in range(30)]
    batch2 = [(100, generate_text(3) + " ")]
    batch3 = [(200 + n, generate_text(n)) for n in range(90)]
    _, initial_buckets = add_batch(batch1)
    results, updated_buckets = add_batch(batch2)
    assert [row[:4] for row in results] == [(100, 100, 2, True)]
    assert (
        len(initial_buckets) > 4
        and len(updated_buckets.items() - initial_buckets.items()) == 1
    )
    results, final_buckets = add_batch(batch3)
    assert_rows(
        results,
        [
            row
            for row in expected_exact_dedup(batch1 + batch2 + batch3)
            if row[0] >= 200
        ],
    )
    assert (
        len(final_buckets) > len(updated_buckets)
        and add_batch(batch3)[0][0].group_size > 1
    )


def test_near_duplicates_match_brute_force(spark, rows):
    assert_rows(
        jaccard_groups(create_corpus_df(spark, rows)).drop("kept", "text_hash"),
        expected_near_dedup(rows),
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [("0.75", 5), ("0.5", 2), ("0.9", 1), ("1", 3)]
)
def test_similar_pairs_are_counted_exactly_once_across_blocks_and_ranges(
    spark, threshold, width
):
    rows = generate_near_duplicates(width)
    result_df = jaccard_groups(
        create_corpus_df(spark, rows),
        float(threshold),
        width,
        block_tokens=6_000,
        range_bytes=10_000,
    )
    assert_rows(
        result_df.drop("kept", "text_hash"), expected_near_dedup(rows, threshold, width)
    )
    assert result_df.where("kept != (doc_id = component_id)").isEmpty()


@pytest.mark.parametrize("block_tokens", [300, 3_000])
def test_skipping_connected_pairs_in_large_groups_preserves_components(
    spark, monkeypatch, block_tokens
):
    monkeypatch.setattr(jaccard_join, "CROWDED_BLOCKS", 2)
    rows = generate_near_duplicates(11)
    result_df = jaccard_groups(
        create_corpus_df(spark, rows), count_links=False, block_tokens=block_tokens
    )
    assert_rows(
        result_df.drop("kept", "text_hash"),
        [row[:3] for row in expected_near_dedup(rows)],
    )


def test_default_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "a b c d e f"),
        (4, "É"),
        (5, "é"),
    ]
    result_df = jaccard_groups(create_corpus_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)])


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (201, 200), (300, 300)], "node long, root long"
    )
    assert_rows(
        connected_components(edges_df),
        [*[(node, 0) for node in range(1, 100)], (201, 200)],
    )


@pytest.mark.parametrize(
    ("drop", "kept"),
    [
        (drop_copies, [2, 3, 4, 6, 9, 10, 11, 12]),
        (drop_near_copies, [0, 1, 2, 3, 4, 6, 9, 10, 12]),
    ],
)
def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, drop, kept):
    result_df = drop(create_corpus_df(spark, EDGE_CASE_ROWS))
    expected_df = create_corpus_df(spark, [EDGE_CASE_ROWS[i] for i in kept])
    assert result_df.columns == expected_df.columns
    assert_rows(result_df, expected_df.collect())
