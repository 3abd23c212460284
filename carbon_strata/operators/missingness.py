"""Missing-value profiling. A value is missing if it is null or a numeric NaN."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.missing import present_value
from carbon_strata.functions.numeric import half_even_pct, share_pct
from carbon_strata.functions.periods import bin_floor


@dataclass(frozen=True)
class Stage:
    """A named subset of a table, defined by a row filter and a list of columns."""

    name: str
    rows: Column
    columns: Sequence[str]


def has_no_missing_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether a row has no missing values in ``columns``."""
    return reduce(
        and_, [present_value(df.schema[name]).isNotNull() for name in columns]
    )


def _non_missing_counts(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.array(*[F.count(present_value(df.schema[name])) for name in columns])


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-missing count, along with the table's shape."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        _non_missing_counts(df, df.columns).alias("present"),
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return counts.select("row_count", F.posexplode("present")).select(
        (F.col("pos") + 1).alias("column_no"),
        names[F.col("pos")].alias("column_name"),
        types[F.col("pos")].alias("column_type"),
        F.col("col").alias("non_null"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    )


def missing_counts(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return ``row_count`` and ``missing_count`` per stage and column, including empty stages.

    The table is scanned once and each value is counted once: rows are pre-aggregated by the combination
    of stages they belong to, and only those few groups are exploded by stage.
    """
    columns = [
        name for name in df.columns if any(name in stage.columns for stage in stages)
    ]
    flags = {f"in_{index}": stage.rows for index, stage in enumerate(stages)}
    partial_counts = (
        df.where(reduce(or_, flags.values()))
        .groupBy(*[condition.alias(flag) for flag, condition in flags.items()])
        .agg(
            F.count("*").alias("rows"),
            _non_missing_counts(df, columns).alias("present"),
        )
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(True) for _ in flags], F.lit(0), F.array_repeat(F.lit(0), len(columns))
    )
    column_counts = partial_counts.union(zero_counts).select(
        *flags, "rows", F.posexplode("present")
    )
    memberships = [
        F.when(
            F.col(flag)
            & F.col("pos").isin([columns.index(name) for name in stage.columns]),
            stage.name,
        )
        for flag, stage in zip(flags, stages)
    ]
    stage_counts = column_counts.withColumn(
        "stage", F.explode(F.array_compact(F.array(*memberships)))
    )
    return stage_counts.groupBy(
        "stage", F.lit(columns)[F.col("pos")].alias("column_name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("col")).alias("missing_count"),
    )


def missing_summary(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return the missing count and percentage, rounded to two decimals, per stage and column."""
    missing_pct = half_even_pct(F.col("missing_count"), F.col("row_count")).alias(
        "missing_pct"
    )
    return missing_counts(df, stages).select(
        "stage", "column_name", "missing_count", missing_pct
    )


def missing_ranking(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Rank the columns with missing values in each stage by descending missing count."""
    rank_window = Window.partitionBy("stage").orderBy(
        F.desc("missing_count"), "column_name"
    )
    nonzero_counts = missing_counts(df, stages).where(F.col("missing_count") > 0)
    return nonzero_counts.select(
        "stage",
        "column_name",
        share_pct(F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
        F.row_number().over(rank_window).alias("place"),
    )


def stage_report(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return each stage's shape, missing counts, distinct ``country`` count and year range, including empty stages."""
    missing_stats = (
        missing_counts(df, stages)
        .groupBy("stage")
        .agg(
            F.max("row_count").alias("row_count"),
            F.count("*").cast("int").alias("column_count"),
            F.sum("missing_count").alias("missing_cells"),
            F.count_if(F.col("missing_count") > 0)
            .cast("int")
            .alias("columns_with_gaps"),
        )
    )

    def build_coverage_agg(stage: Stage) -> Column:
        year = F.when(stage.rows, F.col("year"))
        return F.struct(
            F.lit(stage.name).alias("stage"),
            F.bool_or(stage.rows).alias("occurs"),
            F.min(year).alias("min_year"),
            F.max(year).alias("max_year"),
        )

    country_coverage = df.groupBy("country").agg(
        F.array(*map(build_coverage_agg, stages)).alias("stages")
    )
    stage_coverage = (
        country_coverage.select("country", F.inline("stages"))
        .groupBy("stage")
        .agg(
            F.count(F.when(F.col("occurs"), F.col("country"))).alias("names"),
            F.min("min_year").alias("min_year"),
            F.max("max_year").alias("max_year"),
        )
    )
    return missing_stats.join(stage_coverage, "stage", "left").fillna({"names": 0})


def year_extent(df: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum year."""
    return df.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def with_year_bin(df: DataFrame, width: int = 10) -> DataFrame:
    """Add each year's bin ``(bin_low, bin_high]``. Bins start at the minimum year, which is itself excluded."""
    bin_low = bin_floor(
        F.col("year"), year_extent(df).select("min_year").scalar(), width
    )
    return df.withColumn("bin_low", bin_low).withColumn(
        "bin_high", F.col("bin_low") + width
    )


def coverage_by_year(df: DataFrame, column: str) -> DataFrame:
    """Count each year's rows (``total``) and those where ``column`` is present (``known``) or missing (``unknown``)."""
    present_count = F.count(present_value(df.schema[column]))
    return (
        df.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("total"),
            present_count.alias("known"),
            (F.count("*") - present_count).alias("unknown"),
        )
    )


def missing_by_year_bin(df: DataFrame, column: str, width: int = 10) -> DataFrame:
    """Return a column's row count and missing percentage (null for empty bins) per :func:`with_year_bin` bin."""
    window = Window.orderBy("year")
    bin_low = bin_floor(F.col("year"), F.first("year").over(window), width)
    coverage = coverage_by_year(df, column).withColumns(
        {"low": bin_low, "origin": F.first("year").over(window)}
    )
    # Generate every bin from the previous row's bin to the current one so that empty bins are included.
    bin_ranges = coverage.withColumn(
        "start", F.coalesce(F.lag("low").over(window), "origin")
    )
    all_bins = bin_ranges.withColumn(
        "bin_low", F.explode(F.sequence("start", "low", F.lit(width)))
    )

    def sum_within_bin(name: str) -> Column:
        return F.sum(F.when(F.col("bin_low") == F.col("low"), F.col(name)).otherwise(0))

    return all_bins.groupBy("bin_low").agg(
        (F.col("bin_low") + width).alias("bin_high"),
        sum_within_bin("total").alias("row_count"),
        share_pct(sum_within_bin("unknown"), sum_within_bin("total")).alias(
            "missing_pct"
        ),
    )
