"""Filtering and cleaning of panel data, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.missing import finite_or_null, is_country_code, null_if_nan
from carbon_strata.schemas import MEASURES, PANEL_COLUMNS, PANEL_KEY

# Year range used for extraction and clustering. GDP is not published for later years.
FIRST_YEAR = 1900
LAST_YEAR = 2022


def select_panel_columns(df: DataFrame) -> DataFrame:
    """Select the seven panel columns in order."""
    return df.select(*PANEL_COLUMNS)


def in_years(first_year: int | None = None, last_year: int | None = None) -> Column:
    """Build a predicate matching non-null years within the inclusive bounds. Both bounds are optional."""
    year = F.col("year")
    condition = year.isNotNull()
    if first_year is not None:
        condition &= year >= first_year
    if last_year is not None:
        condition &= year <= last_year
    return condition


def filter_year_range(
    df: DataFrame,
    first_year: int | None = FIRST_YEAR,
    last_year: int | None = LAST_YEAR,
) -> DataFrame:
    """Keep rows whose year is within the inclusive bounds."""
    return df.where(in_years(first_year, last_year))


def require_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null country or year."""
    return df.where(F.col("country").isNotNull() & F.col("year").isNotNull())


def drop_aggregate_entities(df: DataFrame) -> DataFrame:
    """Drop aggregate entities such as World, which have no country code."""
    return df.where(is_country_code(F.col("iso_code")))


def nan_to_null(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the columns to double and replace NaN with null so that averages ignore it."""
    return df.withColumns(
        {name: null_if_nan(F.col(name).cast("double")) for name in columns}
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all columns by default)."""
    return df.dropna(subset=None if columns is None else list(columns))


def country_rows(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep country-level rows with non-null keys, replacing NaN measures with null."""
    return nan_to_null(drop_aggregate_entities(require_keys(df)), measures)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null country, ISO code or year. The code's format is not validated."""
    return require_keys(df).where(F.col("iso_code").isNotNull())


def country_years(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per country and year, dropping those missing any of the given measures.

    Each measure takes its maximum finite value, so duplicate rows do not affect the result.
    This also removes skew, as each country is left with at most one row per calendar year.
    """
    max_exprs = [F.max(finite_or_null(F.col(name))).alias(name) for name in measures]
    return (
        drop_null_keys(df)
        .groupBy(*PANEL_KEY)
        .agg(*max_exprs)
        .dropna(subset=list(measures))
    )


def positive_country_years(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the :func:`country_years` rows in which all the given measures are positive."""
    yearly_df = country_years(df, measures)
    for name in measures:
        yearly_df = yearly_df.where(F.col(name) > 0)
    return yearly_df
