"""Entity profiling and checks for duplicate or conflicting names, codes and keys. Strings are compared exactly."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.missing import column_named, is_finite, null_if_nan
from carbon_strata.operators.cleaning import nan_to_null, require_keys
from carbon_strata.operators.groups import (
    broadcast_if_small,
    join_summary,
    salted_join,
    top_rows,
)
from carbon_strata.schemas import COUNTRY_KEY, PANEL_COLUMNS
from carbon_strata.session import materialize

TONNES_PER_MILLION_TONNES = 1e6


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows sorted by the given columns, ascending with nulls last."""
    return top_rows(
        df, [column_named(name).asc_nulls_last() for name in order_by], count
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each non-null value of a column, most frequent first."""
    value = column_named(column)
    counts = (
        df.where(value.isNotNull()).groupBy(value).agg(F.count("*").alias("row_count"))
    )
    return counts.orderBy(F.desc("row_count"), value)


def aggregate_entities(panel: DataFrame) -> DataFrame:
    """Count the rows with a null ISO code per entity, and add the total number of such entities."""
    entities = (
        panel.where(F.col("iso_code").isNull())
        .groupBy("country")
        .agg(F.count("*").alias("row_count"))
    )
    return join_summary(entities, entities.agg(F.count("*").alias("entity_total")), [])


def top_countries_by_mean(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries by mean CO2, including aggregate entities. Null means sort last."""
    mean = null_if_nan(F.avg(null_if_nan("co2")))
    means = (
        panel.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(mean.alias("mean_co2"))
    )
    return top_rows(means, [F.desc_nulls_last("mean_co2"), "country"], count)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Count total, distinct and duplicate rows, treating null and NaN as equal.

    Rows are first counted by hash, and only those that share a hash are compared in full.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    other_cols = [column_named(name) for name in df.columns if name not in float_cols]
    # Pack the floats into one array to keep the generated grouping code small enough for the JVM to compile.
    float_array = F.array(
        *[F.coalesce(column_named(name), F.lit(math.nan)) for name in float_cols]
    )
    hashed_df = df.select(F.struct(*other_cols, float_array).alias("row")).withColumn(
        "hash", F.xxhash64("row")
    )
    duplicate_hashes = broadcast_if_small(
        hashed_df.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    counts = (
        hashed_df.join(duplicate_hashes, "hash", "left_semi").groupBy("row").count()
    )
    total = F.lit(df.count()).cast("long")
    duplicates = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    return counts.agg(total, total - duplicates, duplicates).toDF(
        "row_count", "distinct_rows", "duplicate_rows"
    )


def panel_key_conflicts(panel: DataFrame) -> DataFrame:
    """Find duplicate (country, year) keys. ``versions`` is 1 for exact duplicates and greater for conflicts."""
    versions = (
        nan_to_null(require_keys(panel))
        .groupBy(*PANEL_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    key_stats = versions.groupBy("country", "year").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("co2").alias("min_co2"),
        F.max("co2").alias("max_co2"),
    )
    return key_stats.where(F.col("row_count") > 1)


def name_code_conflicts(panel: DataFrame) -> DataFrame:
    """Find country name and ISO code pairs that are not one-to-one, with each code's most frequent name."""
    pairs = (
        panel.dropna(subset=list(COUNTRY_KEY))
        .groupBy(*COUNTRY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    pairs = materialize(pairs)
    code_stats = pairs.groupBy("iso_code").agg(
        F.count("*").alias("names_for_code"),
        F.min(F.struct(-F.col("row_count"), "country"))["country"].alias("main_name"),
    )
    name_stats = pairs.groupBy("country").agg(F.count("*").alias("codes_for_name"))
    with_code_stats = salted_join(
        pairs, code_stats, ["iso_code"], spread_by=["country"]
    )
    enriched_df = salted_join(
        with_code_stats, name_stats, ["country"], spread_by=["iso_code"]
    )
    return enriched_df.where(
        (F.col("names_for_code") > 1) | (F.col("codes_for_name") > 1)
    ).select(
        *COUNTRY_KEY,
        "names_for_code",
        "codes_for_name",
        "row_count",
        "first_year",
        "last_year",
        "main_name"
    )


def per_capita_consistency(
    panel: DataFrame, tolerance_pct: float = 1.0, rounding_step: float = 0.001
) -> DataFrame:
    """Count the rows per year whose per-capita CO2 is inconsistent with their CO2 and population.

    All three are clustering features, so a mismatch gives conflicting signals about a country. Both CO2
    values are published in multiples of ``rounding_step``; that rounding error is allowed on top of the tolerance.
    ``largest_gap`` is in tonnes per person.
    """
    is_valid = reduce(
        and_,
        map(is_finite, ("population", "co2", "co2_per_capita")),
        F.col("population") > 0,
    )
    per_capita_factor = TONNES_PER_MILLION_TONNES / F.col("population")
    expected = F.col("co2") * per_capita_factor
    error = F.abs(F.col("co2_per_capita") - expected)
    tolerance = F.abs(expected) * tolerance_pct / 100 + rounding_step / 2 * (
        1 + per_capita_factor
    )
    return (
        require_keys(panel)
        .where(is_valid)
        .groupBy("year")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(error > tolerance).alias("mismatches"),
            F.max(error).alias("largest_gap"),
        )
    )
