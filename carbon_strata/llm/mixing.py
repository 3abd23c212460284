"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a row of slots, each for one block of equally many words. Golden-ratio points, read against
the sources' cumulative shares, give every slot its source, so any stretch of the mix holds the sources
nearly in their proportions. A source's n-th slot takes the n-th block of its shuffled documents.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.llm.ordering import with_exclusive_prefix_sum
from carbon_strata.llm.selection import apply_decisions, text_hash
from carbon_strata.llm.tasks import stage, texts_of
from carbon_strata.llm.words import WORD
from carbon_strata.operators.groups import (
    broadcast_if_small,
    join_summary,
    rank_within,
    running_total,
)
from carbon_strata.session import materialize

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_POINTS_PER_PAGE = 1024


class Mix(NamedTuple):
    """What a mix takes of each row, and in which order.

    ``documents`` has a row for each input row: ``doc_id``, ``size``, ``source_size``, ``target``, the
    words ``taken`` with repeats counted, ``source`` and ``text_hash``. ``schedule`` lists the mix itself:
    at ``offset`` in ``slot`` lie ``length`` words of ``doc_id`` from word ``start`` on, in its ``epoch``.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix a corpus with a ``source`` column to ``weights``, a frame of ``source`` and ``weight``.

    The sources divide ``share`` times all words among them by weight. None is read more than
    ``max_epochs`` times; what it cannot supply goes to the others. Each gives its target to the word,
    and is shuffled anew for every epoch. Only sizes are shuffled, never texts, and reruns agree.

    Null is a source like any other, and one without a positive weight gives nothing. Null, empty and
    blank texts have size 0 and are never taken; a long text runs over several blocks. Rows with null or
    repeated ids count each on its own. An empty corpus gives no rows.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    texts = texts_of(docs, F.col("source").cast("string"), text_hash())
    size = F.regexp_count("text", F.lit(WORD)).cast("long")
    rows = stage(
        texts.withColumns({"size": size, "row": F.monotonically_increasing_id()}).drop(
            "text"
        )
    )

    quotas = source_targets(rows, weights, share, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    lined_up = running_total(quotas, [], ["source"], "blocks")
    sources = broadcast_if_small(
        lined_up.withColumn("first_point", F.expr("running_total - blocks"))
    )
    rows = join_summary(rows, sources, ["source"])

    pieces = _split_into_blocks(rows, block_words, seed).join(
        _assign_slots(sources), ["first_point", "block"]
    )
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = rows.join(taken, "row", "left").fillna(0, ["taken"])
    return Mix(
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "text_hash"
        ),
        pieces.select("slot", "offset", "source", "doc_id", "epoch", "start", "length"),
    )


def resample(docs: DataFrame, mix: Mix) -> DataFrame:
    """Every row of ``docs`` as often as the mix takes it. The one that ends a source counts if half is taken."""
    return apply_decisions(
        docs,
        mix.documents,
        F.round(F.col("taken") / F.greatest("size", F.lit(1))),
        by=["source"],
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """The weights 1 to ``cycle``, again and again, for the sources in code point order with null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = rank_within(sources, [], [F.asc_nulls_last("source")])
    return ranked.select("source", ((F.col("place") - 1) % cycle + 1).alias("weight"))


def source_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """``source_size`` and ``target`` of each source of rows with a ``size``.

    The words per unit of weight rise until no further source runs dry. Sources stay on the executors.
    """
    wanted = weights.where(F.col("weight") > 0).groupBy(
        F.col("source").cast("string").alias("source")
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_summary(
        sizes,
        wanted.agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(sources.fillna(0, ["weight"]))
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        dry = (weight > 0) & (limit <= weight * level)
        open_words = F.sum("source_size") * share - F.sum(
            F.when(dry, limit).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(open_words, F.sum(F.when(~dry, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.select(
                "source", "source_size", F.least(weight * level, limit).alias("target")
            )
        level = raised


def golden_step(n_points: int) -> int:
    """The step near ``n_points`` over the golden ratio whose multiples visit all points most evenly.

    Such a step is prime to the number of points, and has small quotients in Euclid's algorithm.
    """

    def unevenness(step: int) -> float:
        larger, smaller, quotients = n_points, step, 0
        while smaller:
            larger, smaller, quotients = (
                smaller,
                larger % smaller,
                quotients + larger // smaller,
            )
        return quotients if larger == 1 else math.inf

    ideal = round(n_points * INVERSE_GOLDEN_RATIO)
    return min(
        range(max(1, ideal - 100), ideal + 101),
        key=lambda step: (unevenness(step), abs(step - ideal)),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Every ``slot`` with its source, named by ``first_point``, and its rank among that source's: the ``block``.

    Points lie on a grid with a cell for every block, so each source gets exactly its number of slots.
    """
    n_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    point = f"CAST(CAST(id AS DECIMAL(19)) * {golden_step(n_slots)} % {max(n_slots, 1)} AS BIGINT)"
    points = sources.sparkSession.range(n_slots).selectExpr(
        "id AS slot", f"{point} AS point"
    )
    pages = f"sequence(first_point DIV {_POINTS_PER_PAGE}, (running_total - 1) DIV {_POINTS_PER_PAGE})"
    shares = sources.where("blocks > 0").selectExpr(
        "first_point", "running_total", f"explode({pages}) AS page"
    )
    paged = points.withColumn("page", F.expr(f"point DIV {_POINTS_PER_PAGE}")).join(
        broadcast_if_small(shares), "page"
    )
    slots = paged.where("first_point <= point AND point < running_total").select(
        "slot", "first_point"
    )
    return with_exclusive_prefix_sum(
        slots, ["first_point"], ["slot"], F.lit(1), "block", bits=n_slots.bit_length()
    )


def _split_into_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Lay each source's shuffled epochs end to end as far as its quota, and cut them into blocks."""
    epochs = F.explode(F.expr("sequence(0, (quota - 1) DIV source_size)")).alias(
        "epoch"
    )
    readings = rows.where("size > 0 AND quota > 0").select("*", epochs)
    shuffled = readings.withColumn(
        "draw", F.xxhash64("doc_id", "text_hash", "epoch", F.lit(seed))
    )
    placed = with_exclusive_prefix_sum(
        shuffled,
        ["first_point", "epoch"],
        ["draw", "doc_id", "row"],
        F.col("size"),
        "before",
    )
    placed = placed.withColumn(
        "first_word", F.expr("epoch * source_size + before")
    ).where("first_word < quota")
    placed = placed.withColumn("end_word", F.expr("least(first_word + size, quota)"))
    blocks = F.explode(
        F.expr(
            f"sequence(first_word DIV {block_words}, (end_word - 1) DIV {block_words})"
        )
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first_word", block_start)
    end = F.least("end_word", block_start + block_words)
    cuts = {
        "offset": start - block_start,
        "start": start - F.col("first_word"),
        "length": end - start,
    }
    return placed.withColumn("block", blocks).withColumns(cuts)
