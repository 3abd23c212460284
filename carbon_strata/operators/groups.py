"""Per-group joins, rankings and aggregations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.session import materialize

ROWS_PER_SALT_BUCKET = 50_000
MAX_HOT_GROUPS = 1_000
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Without the hint, Spark learns the size of an aggregate only after shuffling both sides of the join.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single ``summary`` row, using null-safe key matching.

    Spark broadcasts the summary only if it estimates it to be small. Otherwise AQE splits skewed
    partitions, but only when both sides are shuffled solely for the join. Using a single struct as
    the join key ensures this: no upstream or downstream aggregate can share the join's partitioning.
    """
    value_cols = [name for name in summary.columns if name not in keys]
    if not keys:
        scalar_subquery = summary.select(F.struct(*value_cols)).scalar()
        return df.withColumn("_summary", scalar_subquery).select(
            *df.columns, "_summary.*"
        )
    join_key = F.struct(*keys).alias("_group")
    return (
        df.select("*", join_key)
        .join(summary.select(join_key, *value_cols), "_group", how)
        .drop("_group")
    )


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run :func:`join_summary` with hot keys salted, for summaries that may be too large to broadcast.

    One pass over the key columns finds the hot keys, and only that bounded list is broadcast. Their summary
    rows are replicated for each salt bucket. Any key cut from the list has under 0.1% of the rows.

    ``spread_by`` names columns that vary within a group and are hashed to form the salt. Without them
    the salt comes from the partition ID, which blocks predicate pushdown through the join.
    """
    key_hash = F.xxhash64(*keys).alias("_fingerprint")
    bucket_counts = df.groupBy(key_hash).agg(
        F.ceil(F.count("*") / rows_per_slice).cast("int").alias("_slices")
    )
    hot_keys = (
        bucket_counts.where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), "_fingerprint")
        .limit(MAX_HOT_GROUPS)
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_fingerprint", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(
        df,
        F.pmod(
            F.hash(*spread_by) if spread_by else F.spark_partition_id(), num_buckets
        ),
    )
    replicated_summary = add_salt(
        summary, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_summary(salted_df, replicated_summary, [*keys, "_salt"], how).drop(
        "_salt"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Using an aggregate allows partial aggregation before the shuffle and also works on streams.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows in the given order, prepending their 1-based rank as ``place``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so skewed groups are pruned early.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= count)


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based rank in its group (``place``) and the ``group_size``. Scales to groups of any size."""
    rank = F.col("_before") + F.col("_position") - F.col("_first_position") + 1
    partitioned_df = _range_partition_with_offsets(df, group_cols, order_by, F.lit(1))
    return partitioned_df.select(
        *df.columns, rank.alias("place"), F.col("_group_total").alias("group_size")
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add a column's ``running_total`` per group, including the current row. Scales to groups of any size."""
    partial_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_range").orderBy("_position")
    )
    partitioned_df = _range_partition_with_offsets(
        df, group_cols, order_by, F.col(value_col)
    )
    return partitioned_df.select(
        *df.columns, (F.col("_before") + partial_sum).alias("running_total")
    )


def _range_partition_with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Range-partition and sort the rows, adding each group's total weight in earlier partitions as an offset.

    A plain window would sort a whole group in one task. The partitions are materialized because their
    sampled boundaries would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight).alias("total"), F.min("_position").alias("_first_position")
    )
    offsets = subtotals.select(
        *range_keys,
        "_first_position",
        (F.sum("total").over(group_window.orderBy("_range")) - F.col("total")).alias(
            "_before"
        ),
        F.sum("total").over(group_window).alias("_group_total"),
    )
    return join_summary(partitioned_df, broadcast_if_small(offsets), range_keys)
