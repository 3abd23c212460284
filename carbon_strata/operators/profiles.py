"""Country profiles: per-country aggregates and the eligibility rules for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.missing import is_finite
from carbon_strata.operators.cleaning import country_rows, filter_year_range
from carbon_strata.schemas import COUNTRY_KEY

MEASURE_MEANS = ("avg_co2", "avg_co2_per_capita", "avg_gdp", "avg_population")
PROFILE_MEANS = (*MEASURE_MEANS, "avg_co2_recent")
PROFILE_COLUMNS = (
    *COUNTRY_KEY,
    *MEASURE_MEANS,
    "data_points",
    "first_year",
    "last_year",
    "avg_co2_recent",
)

_MISSING_MEAN_OUTCOMES = {
    "avg_co2": "no_co2",
    "avg_co2_per_capita": "no_per_capita",
    "avg_gdp": "no_gdp",
    "avg_population": "no_population",
    "avg_co2_recent": "no_recent_co2",
}


@dataclass(frozen=True)
class ProfileRules:
    """Profile settings: the first year considered recent, the minimum row count and the means that must be finite."""

    recent_from: int = 2010
    min_rows: int = 5
    required_means: tuple[str, ...] = PROFILE_MEANS

    def averaged_values(self) -> dict[str, Column]:
        """Map each profile mean to the expression it averages."""
        expressions = {name: F.col(name.removeprefix("avg_")) for name in MEASURE_MEANS}
        return {
            **expressions,
            "avg_co2_recent": F.when(F.col("year") >= self.recent_from, F.col("co2")),
        }

    def is_eligible(self) -> Column:
        """Return whether a profile has enough rows and non-null total and per-capita CO2 means."""
        has_co2 = F.col("avg_co2").isNotNull() & F.col("avg_co2_per_capita").isNotNull()
        return (F.col("data_points") >= self.min_rows) & has_co2

    def is_complete(self) -> Column:
        """Return whether a profile can be clustered: it is eligible and all required means are finite."""
        return reduce(and_, map(is_finite, self.required_means), self.is_eligible())


DEFAULT_RULES = ProfileRules()


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _count_and_year_range_aggs() -> list[Column]:
    return [
        F.count("*").alias("data_points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ]


def country_profiles(
    df: DataFrame, keys: Sequence[str] = (), rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate cleaned rows into one profile per group and country. Means skip nulls; every row is a data point."""
    means = [F.avg(expr).alias(name) for name, expr in rules.averaged_values().items()]
    return (
        df.groupBy(*keys, *COUNTRY_KEY)
        .agg(*means, *_count_and_year_range_aggs())
        .select(*keys, *PROFILE_COLUMNS)
    )


def profile_panel(panel: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    """Build country profiles from a raw panel, restricted to the extraction year range."""
    return country_profiles(country_rows(filter_year_range(panel)), rules=rules)


def compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str], rules: ProfileRules, **aggs: Column
) -> DataFrame:
    """Compute mergeable sums and counts for :func:`country_profiles`, plus any extra ``aggs``."""
    partial_aggs = [
        agg
        for name, expr in rules.averaged_values().items()
        for agg in (
            F.sum(expr).alias(f"{name}_sum"),
            F.count(expr).alias(f"{name}_count"),
        )
    ]
    return df.groupBy(*keys, *COUNTRY_KEY).agg(
        *partial_aggs, *_count_and_year_range_aggs(), *_alias_columns(aggs)
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Merge :func:`compute_partial_aggregates` results into country profiles, plus any extra ``aggs``."""
    merged = partials.groupBy(*keys, *COUNTRY_KEY).agg(
        *[
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in PROFILE_MEANS
        ],
        F.sum("data_points").alias("data_points"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        *_alias_columns(aggs),
    )
    return merged.select(*keys, *PROFILE_COLUMNS, *aggs)


def filter_eligible_countries(
    profiles: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the profiles with enough rows and non-null total and per-capita CO2 means."""
    return profiles.where(rules.is_eligible())


def filter_complete_profiles(
    profiles: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the profiles that qualify for clustering."""
    return profiles.where(rules.is_complete())


def country_eligibility(
    profiles: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Label each country as ``complete`` or with the first rule that excludes it from clustering."""
    outcome = F.when(rules.is_complete(), "complete").when(
        F.col("data_points") < rules.min_rows, "too_few_rows"
    )
    for mean_col, reason in _MISSING_MEAN_OUTCOMES.items():
        if mean_col in ("avg_co2", "avg_co2_per_capita", *rules.required_means):
            outcome = outcome.when(F.col(mean_col).isNull(), reason)
    return profiles.select(
        *COUNTRY_KEY,
        "data_points",
        outcome.otherwise("infinite_value").alias("outcome"),
    )
