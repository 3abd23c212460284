"""Summary statistics and correlations for numeric columns. Null, NaN and infinite values are ignored."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carbon_strata.functions.missing import column_named, finite_or_null, is_finite
from carbon_strata.functions.numeric import (
    stable_stddev,
    pearson,
    share_pct,
    has_multiple_values,
)
from carbon_strata.operators.groups import join_summary
from carbon_strata.operators.quantiles import exact_quantiles
from carbon_strata.session import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of all ``DoubleType`` columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, DoubleType)]


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot to one row per finite value, so a single aggregation handles any number of sparse columns."""
    exploded = F.posexplode(
        F.array(*map(column_named, columns)).cast("array<double>")
    ).alias("position", "value")
    return df.select(*passthrough_cols, exploded).where(is_finite("value"))


def _attach_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name``, including columns that have no statistics."""
    name_rows = [
        {"position": position, "column_name": name}
        for position, name in enumerate(columns)
    ]
    name_lookup = create_local_df(
        stats.sparkSession, name_rows, "position int, column_name string"
    )
    return name_lookup.join(stats, "position", "left").drop("position")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact interpolated quartiles."""
    unpivoted = _unpivot_finite_values(df, columns)
    basic_stats = unpivoted.groupBy("position").agg(
        F.count("*").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.when(F.count("*") > 1, stable_stddev("value")).alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stats = basic_stats.join(
        exact_quantiles(unpivoted, ["position"], "value", QUARTILES), "position"
    )
    summary = _attach_column_names(stats, columns).fillna({"value_count": 0})
    return summary.select(
        "column_name",
        "value_count",
        "mean_value",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Compute each column's quartiles (relative rank error 1/accuracy) and exact count, min and max in one pass."""
    stats = (
        _unpivot_finite_values(df, columns)
        .groupBy("position")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    summary = _attach_column_names(stats, columns).fillna({"value_count": 0})
    return summary.select(
        "column_name", "value_count", "min_value", *quartiles, "max_value"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are finite."""
    finite_cols = [
        finite_or_null(column_named(name).cast("double")) for name in columns
    ]
    values = df.select(finite_cols).toDF(
        *[f"value_{index}" for index in range(len(columns))]
    )
    aggs, stack_args = [], []
    for (a, x), (b, y) in combinations_with_replacement(
        zip(columns, values.columns), 2
    ):
        paired = [
            F.expr(f"if({other} IS NULL, NULL, {column})")
            for column, other in ((x, y), (y, x))
        ]
        correlation = (
            F.when(has_multiple_values(x), 1.0) if a == b else pearson(*paired)
        )
        aggs += [
            F.count(paired[0]).alias(f"count_{x}_{y}"),
            correlation.alias(f"correlation_{x}_{y}"),
        ]
        for pair in sorted({(a, b), (b, a)}):
            stack_args += [*map(F.lit, pair), f"count_{x}_{y}", f"correlation_{x}_{y}"]
    matrix = F.stack(F.lit(len(columns) ** 2), *stack_args).alias(
        "column_a", "column_b", "pair_count", "correlation"
    )
    return values.agg(*aggs).select(matrix)


def compute_target_correlations(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's coverage and correlation with ``target``, over the rows where ``target`` is finite."""
    valid_rows = df.where(is_finite(column_named(target)))
    stats = (
        _unpivot_finite_values(
            valid_rows, columns, column_named(target).alias("target")
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("pair_count"),
            pearson(F.col("value"), F.col("target")).alias("correlation"),
        )
    )
    correlations = _attach_column_names(stats, columns).fillna({"pair_count": 0})
    return join_summary(
        correlations, valid_rows.agg(F.count("*").alias("rows")), []
    ).select(
        "column_name",
        "pair_count",
        share_pct(F.col("pair_count"), F.col("rows")).alias("coverage_pct"),
        "correlation",
    )
