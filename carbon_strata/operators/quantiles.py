"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module uses a histogram to
find the few narrow buckets that contain the target ranks, then sorts only their values, in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.operators.groups import (
    broadcast_if_small,
    join_summary,
    running_total,
)

_BUCKETS_PER_DOUBLING = 64
_EXPONENT_LOWER_BOUND = -1100


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. All doubles fit in under 300,000 buckets."""
    magnitude = F.floor(
        (F.log2(F.abs(value)) - _EXPONENT_LOWER_BOUND) * _BUCKETS_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each named quantile.

    Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated between neighbours.
    Nulls are skipped; all other values must be finite.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )
    values = values.withColumn("bucket", _log_bucket(F.col("value")))

    window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "bucket").agg(F.count("*").alias("size"))
    histogram = histogram.withColumns(
        {
            "before": F.sum("size").over(window.orderBy("bucket")) - F.col("size"),
            "n": F.sum("size").over(window),
        }
    )
    positions = {
        name: probability * (F.col("n") - 1) for name, probability in quantiles.items()
    }
    target_ranks = F.array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)]
    )
    has_target_rank = F.exists(
        target_ranks,
        lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size")),
    )

    target_buckets = broadcast_if_small(histogram.where(has_target_rank).drop("size"))
    candidates = join_summary(values, target_buckets, [*keys, "bucket"])
    value_counts = candidates.groupBy(*keys, "bucket", "before", "n", "value").agg(
        F.count("*").alias("copies")
    )
    ranked = running_total(value_counts, [*keys, "bucket"], ["value"], "copies")
    end_rank = F.col("before") + F.col("running_total")

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (position >= end_rank - F.col("copies")) & (position < end_rank),
                F.col("value"),
            )
        )

    def interpolate(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
