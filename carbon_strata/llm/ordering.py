"""Hash-based row ordering: bounded sampling and skew-tolerant prefix sums within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES_PER_PARTITION = 8


def hash_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest values of the 64-bit ``hash_col``.

    A plain top-k would send ``max_rows`` rows from every partition to a single task, so rows are
    first filtered map-side with a conservative hash threshold derived from the row count.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(hash_col <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    bits: int = 64,
) -> DataFrame:
    """Add a column with the sum of ``weight`` over the preceding rows in each group. Group keys must not be null.

    The first ``order_by`` column must be an integer uniformly distributed over ``bits`` bits, such as a hash.
    Its high bits split each group into several slices per partition, which spreads a skewed group across
    all tasks; only the per-slice totals are combined. The input is scanned twice, so it should be materialized.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = max(0, bits - (SLICES_PER_PARTITION * n_partitions).bit_length())
    sliced = df.withColumns(
        {"_slice": F.shiftright(order_by[0], shift), "_weight": weight.cast("long")}
    )
    slice_keys = [*group_by, "_slice"]

    def prefix_sum(partition_by: Sequence[str], *by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum("_weight").alias("_weight"))
    slice_offsets = slice_totals.select(
        *slice_keys, prefix_sum(group_by, "_slice").alias("_start")
    )
    joined = sliced.join(slice_offsets.hint("shuffle_hash"), slice_keys)
    return joined.select(
        *df.columns,
        (F.col("_start") + prefix_sum(slice_keys, *order_by)).alias(output_col)
    )
