"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Identical sets are deduplicated before the join. The distinct sets are partitioned into bounded blocks
that co-locate likely matches, and a join on prefix shingles finds the other blocks each set must be
compared with. A pair of blocks forms a tile: one bounded task that filters and verifies candidate pairs.
Each pair belongs to exactly one tile, so it is verified once, and a tile returns one row per linked set
rather than one per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    unpack,
)
from carbon_strata.llm.components import connected_components
from carbon_strata.llm.selection import apply_decisions
from carbon_strata.llm.shingles import TEXT_BYTES_PER_RANGE, min_overlap, shingle_sets
from carbon_strata.llm.tasks import Columns, map_chunks, map_groups, stage
from carbon_strata.operators.groups import (
    broadcast_if_small,
    join_summary,
    running_total,
)
from carbon_strata.session import materialize
from carbon_strata.sources.folders import workspace

BLOCK_TOKENS = 1 << 18
# Fixed per-set overhead added to its token count, which caps the number of sets in a block.
_SET_WEIGHT = 256
_SUFFIX_PARTS = 4
# A prefix shingle found in more blocks than this is a hot token and indicates a large near-duplicate cluster.
CROWDED_BLOCKS = 16


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    block_tokens: int = BLOCK_TOKENS,
    range_bytes: int = TEXT_BYTES_PER_RANGE,
) -> DataFrame:
    """Link rows whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    connected component), ``n_links`` (the number of directly linked rows), ``kept`` (true for one row
    per component, the one with that ID) and ``text_hash``.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than ``width`` words is
    one shingle, long texts are not truncated, and null, empty or blank texts have no shingles or links.
    Duplicate rows link to each other. Rows that share an ID are compared independently, and a null ID
    labels a component only if it has no other ID. An empty corpus returns no rows.

    Exact duplicates add no join cost. A cluster of m distinct but similar texts has m * m / 2 links, and
    counting them is distributed over as many tiles as needed. With ``count_links=False``, ``n_links`` is
    omitted and the same components are found in time linear in m.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    with workspace(docs.sparkSession, "jaccard-join") as scratch_dir:
        sets = shingle_sets(docs, width, threshold_ratio, scratch_dir, range_bytes)
        # A set that is empty or contains a unique shingle is never a duplicate, so key it by row.
        set_key = F.expr(
            "unhex(if(n_shared = greatest(n_shingles, 1), sha2(tokens, 256), hex(row)))"
        )
        rows = stage(sets.withColumn("set", set_key), scratch_dir)
        distinct_sets = stage(_distinct_sets(rows), scratch_dir)
        join = _BlockJoin(rows, threshold_ratio, block_tokens, scratch_dir)
        labelled = _label_rows(
            rows,
            distinct_sets,
            (
                join.all_links(distinct_sets)
                if count_links
                else join.enough_links(distinct_sets)
            ),
        )
        return materialize(labelled if count_links else labelled.drop("n_links"))


def drop_near_copies(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping one row per :func:`jaccard_groups` component with all its columns."""
    return apply_decisions(
        docs, jaccard_groups(docs, threshold, width, count_links=False), F.col("kept")
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate sets that may have links, counting ``copies`` and using the ``first`` one's ``row`` as their ID."""
    first = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash", "row")
    )
    grouped = rows.where("n_shared > 0").groupBy(
        "set", "anchor", (F.col("n_shared") + _SET_WEIGHT).alias("weight")
    )
    return grouped.agg(
        first.alias("first"), first["row"].alias("row"), F.count("*").alias("copies")
    )


def _prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's prefix length, excluding shingles unique to that set, which sort first."""
    return n_shared - min_overlap(sizes, threshold) + 1


@dataclass(frozen=True)
class _BlockJoin:
    """Self-joins distinct sets using the tokens in ``rows``. Outputs ``row``, a connected ``root`` and ``links``."""

    rows: DataFrame
    threshold: Fraction
    block_tokens: int
    scratch: str

    def all_links(self, distinct_sets: DataFrame) -> DataFrame:
        """Verify every candidate pair."""
        members, prefixes = self._in_blocks(distinct_sets, "anchor")
        return self._verify(members, self._visits(prefixes, prefixes))

    def enough_links(self, distinct_sets: DataFrame) -> DataFrame:
        """Verify candidate pairs, skipping only those already known to be connected.

        For a hot token, blocks are initially compared only with its first block, which connects most of a
        cluster. The sets containing it are then regrouped by component, and those outside its largest
        component are compared with all the others.
        """
        members, prefixes = self._in_blocks(distinct_sets, "anchor")
        token_stats = prefixes.groupBy("token").agg(
            F.min("block").alias("hub"), F.count_distinct("block").alias("blocks")
        )
        hot_tokens = broadcast_if_small(
            token_stats.where(F.col("blocks") > CROWDED_BLOCKS)
        )
        links = self._verify_around(
            members,
            prefixes.join(hot_tokens, "token", "left"),
            "block = nvl(hub, block)",
        )
        if hot_tokens.isEmpty():
            return links

        hot_token_sets = distinct_sets.join(
            prefixes.join(hot_tokens, "token").select("row").distinct(), "row"
        )
        members, prefixes = self._in_blocks(_with_roots(hot_token_sets, links), "root")
        component_sizes = (
            prefixes.join(hot_tokens, "token").groupBy("token", "kin").count()
        )
        largest = broadcast_if_small(
            component_sizes.groupBy("token").agg(
                F.max_by("kin", "count").alias("largest_kin")
            )
        )
        return links.union(
            self._verify_around(
                members, prefixes.join(largest, "token"), "kin != largest_kin"
            )
        )

    def _in_blocks(
        self, distinct_sets: DataFrame, cluster_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sets with a ``block`` assigned in ``cluster_col`` order, and one row per prefix token."""
        weighted_sets = distinct_sets.select(
            "row", "copies", "weight", F.col(cluster_col).alias("kin")
        )
        cumulative = running_total(weighted_sets, [], ["kin", "row"], "weight")
        with_block = cumulative.withColumn(
            "block", F.expr(f"(running_total - weight) DIV {self.block_tokens}")
        )
        members = stage(
            with_block.join(self.rows.select("row", "n_shingles", "tokens"), "row"),
            self.scratch,
        )
        threshold = self.threshold

        def explode_prefixes(chunk: pa.RecordBatch) -> Columns:
            tokens, offsets = unpack(chunk["tokens"], np.int64)
            lengths = _prefix_lengths(
                chunk["n_shingles"].to_numpy(), np.diff(offsets), threshold
            )
            positions = concat_ranges(offsets[:-1], lengths)
            set_indices = lengths_to_segment_ids(lengths)
            columns = {
                name: chunk[name].take(set_indices)
                for name in ("row", "block", "kin", "n_shingles")
            }
            return {
                **columns,
                "token": tokens[positions],
                "ahead": offsets[1:][set_indices] - positions,
            }

        schema = (
            "token long, row long, block long, kin long, n_shingles long, ahead long"
        )
        return members, stage(
            map_chunks(members, explode_prefixes, schema, by="tokens"), self.scratch
        )

    def _visits(
        self, probe_prefixes: DataFrame, index_prefixes: DataFrame
    ) -> DataFrame:
        """Find each probe's ``other`` blocks that share a prefix token and pass the length and positional filters."""
        block_stats = index_prefixes.groupBy(
            "token", F.col("block").alias("other")
        ).agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.max("ahead").alias("room"),
        )
        num, denom = self.threshold.as_integer_ratio()
        length_filter = f"smallest * {num} <= n_shingles * {denom} AND n_shingles * {num} <= largest * {denom}"
        positional_filter = (
            f"least(ahead, room) * {num + denom} >= (n_shingles + smallest) * {num}"
        )
        candidates = probe_prefixes.join(block_stats, "token").where(
            f"block != other AND {length_filter} AND {positional_filter}"
        )
        return candidates.select("row", "other")

    def _verify_around(
        self, members: DataFrame, prefixes: DataFrame, chosen: str
    ) -> DataFrame:
        """Verify pairs within blocks, and cross-block pairs sharing a prefix token with ``chosen`` true on either side."""
        selected = prefixes.where(chosen)
        remaining = prefixes.where(f"NOT ({chosen})")
        return self._verify(
            members,
            self._visits(selected, prefixes).union(self._visits(remaining, selected)),
        )

    def _verify(self, members: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
        replicated = members.withColumn("other", F.col("block")).unionByName(
            members.join(candidate_blocks.distinct(), "row")
        )
        tiles = replicated.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        link_sets = partial(_link_similar_sets, threshold=self.threshold)
        return stage(
            map_groups(
                tiles, ["low", "high"], link_sets, "row long, root long, links long"
            ),
            self.scratch,
        )


def _link_similar_sets(sets: pa.Table, threshold: Fraction) -> Columns:
    """Return each linked set's number of linked rows and its component root (first set) within one tile."""
    sets = sets.sort_by([("block", "ascending"), ("row", "ascending")])
    row_ids = sets["row"].to_numpy()
    row_counts = sets["copies"].to_numpy()
    roots = np.arange(len(sets))
    degrees = np.zeros(len(sets), np.int64)
    for probe, matches in Tile(sets, threshold).links():
        degrees[probe] += row_counts[matches].sum()
        degrees[matches] += row_counts[probe]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    is_linked = degrees > 0
    return {
        "row": row_ids[is_linked],
        "root": row_ids[roots[is_linked]],
        "links": degrees[is_linked],
    }


class Tile:
    """The sets of blocks ``low`` and ``high``, in that order, with an inverted index on the prefixes of ``low``."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()
        self._sizes = sets["n_shingles"].to_numpy()
        tokens, self._offsets = unpack(sets["tokens"], np.uint64)
        vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)
        self._owners = lengths_to_segment_ids(np.diff(self._offsets))
        self._sort_keys = self._owners * len(vocabulary) + self._codes
        self._prefixes = _prefix_lengths(self._sizes, np.diff(self._offsets), threshold)

        blocks = sets["block"].to_numpy()
        is_indexed = blocks == sets["low"][0].as_py()
        self._probes = np.flatnonzero(blocks == sets["high"][0].as_py())
        postings = concat_ranges(
            self._offsets[:-1][is_indexed], self._prefixes[is_indexed]
        )
        self._postings = postings[np.argsort(self._codes[postings], kind="stable")]
        self._list_sizes = np.bincount(self._codes[postings], minlength=len(vocabulary))
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(probe, matches)`` for each set in ``high`` that is similar to earlier sets in ``low``."""
        for probe in self._probes:
            candidates = self._candidates(probe)
            for overlap_fn in (
                self._positional_bound,
                self._suffix_bound,
                self._exact_overlap,
            ):
                if candidates.size:
                    candidates = candidates[
                        :, overlap_fn(probe, *candidates[:3]) >= candidates[3]
                    ]
            if candidates.size:
                yield probe, candidates[0]

    def _candidates(self, probe: int) -> np.ndarray:
        """Return a matrix with one column per set that passes the prefix and length filters for the probe.

        Its rows are the set's index, the probe's and the set's suffix offsets after their last shared
        prefix token, and the overlap still required.
        """
        probe_positions = self._offsets[probe] + np.arange(self._prefixes[probe])
        n_postings = self._list_sizes[self._codes[probe_positions]]
        postings = self._postings[
            concat_ranges(self._list_starts[self._codes[probe_positions]], n_postings)
        ]
        posting_sets = self._owners[postings]
        prefix_overlap = np.bincount(posting_sets, minlength=probe)
        candidates = np.flatnonzero(prefix_overlap[:probe])
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(probe_size, sizes) * self._whole
            >= np.maximum(probe_size, sizes) * self._part
        ]
        last_match = np.zeros(len(prefix_overlap), np.int64)
        np.maximum.at(last_match, posting_sets, np.arange(len(posting_sets)))
        last_match = last_match[candidates]
        required_overlap = -(
            -(probe_size + self._sizes[candidates])
            * self._part
            // (self._part + self._whole)
        )
        return np.array(
            [
                candidates,
                np.repeat(probe_positions, n_postings)[last_match] + 1,
                postings[last_match] + 1,
                required_overlap - prefix_overlap[candidates],
            ]
        )

    def _positional_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        return np.minimum(
            self._offsets[probe + 1] - probe_starts,
            self._offsets[candidates + 1] - candidate_starts,
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at pivots and summing each segment's shorter side."""
        start, end = self._offsets[probe : probe + 2]
        pivots = (
            start
            + (end - start) * np.arange(1, _SUFFIX_PARTS)[:, None] // _SUFFIX_PARTS
        )
        candidate_pivots = np.searchsorted(
            self._sort_keys, candidates * len(self._marks) + self._codes[pivots]
        )
        probe_splits = np.vstack(
            [
                probe_starts,
                np.maximum(pivots, probe_starts),
                np.full(len(probe_starts), end),
            ]
        )
        candidate_splits = np.vstack(
            [
                candidate_starts,
                np.maximum(candidate_pivots, candidate_starts),
                self._offsets[candidates + 1],
            ]
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _exact_overlap(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        probe_codes = self._codes[probe_starts.min() : self._offsets[probe + 1]]
        lengths = self._offsets[candidates + 1] - candidate_starts
        self._marks[probe_codes] = True
        cumulative_matches = lengths_to_offsets(
            self._marks[self._codes[concat_ranges(candidate_starts, lengths)]]
        )
        self._marks[probe_codes] = False
        return np.diff(cumulative_matches[lengths_to_offsets(lengths)])


def _with_roots(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(
        links.selectExpr("row AS node", "root")
    ).withColumnRenamed("node", "row")
    return distinct_sets.join(roots, "row", "left").withColumn(
        "root", F.coalesce("root", "row")
    )


def _label_rows(
    rows: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    degrees = links.groupBy("row").agg(F.sum("links").alias("links"))
    linked = _with_roots(distinct_sets, links).join(degrees, "row", "left")
    linked = linked.selectExpr(
        "set", "first", "root", "copies - 1 + nvl(links, 0) AS n_links"
    )
    representatives = linked.groupBy("root").agg(F.min("first").alias("leader"))
    labels = join_summary(linked, representatives, ["root"]).select(
        "set", "leader", "n_links"
    )
    return join_summary(rows, labels, ["set"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(leader.row, row) = row AS kept",
        "text_hash",
    )
