"""Global and per-country emission trends.

Every function takes an uncleaned panel and operates on its :func:`country_years`, so a window over one
country, or over the yearly totals, contains at most one row per calendar year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import growth_pct, share_pct
from carbon_strata.operators.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    country_years,
    filter_year_range,
    positive_country_years,
)
from carbon_strata.operators.groups import (
    broadcast_if_small,
    join_summary,
    rank_within,
    top_rows,
)
from carbon_strata.schemas import COUNTRY_KEY, PANEL_KEY


def _country_window() -> WindowSpec:
    return Window.partitionBy(*COUNTRY_KEY).orderBy("year")


def _previous_year_value(column: str, window: WindowSpec) -> Column:
    """Return the column's value in the previous calendar year, or null if that year is missing."""
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
    )


def global_co2_growth(panel: DataFrame) -> DataFrame:
    """Compute the reporting country count, total CO2, year-over-year growth and running total per year."""
    totals = (
        country_years(panel, ["co2"])
        .groupBy("year")
        .agg(F.count("*").alias("countries"), F.sum("co2").alias("total_co2"))
    )
    window = Window.orderBy("year")
    return totals.withColumns(
        {
            "growth_pct": growth_pct(
                F.col("total_co2"), _previous_year_value("total_co2", window)
            ),
            "cumulative_co2": F.sum("total_co2").over(window),
        }
    )


def country_yearly_trend(panel: DataFrame) -> DataFrame:
    """Return CO2, year-over-year growth, running total and share of the global total per country-year."""
    yearly = country_years(panel, ["co2"])
    totals = yearly.groupBy("year").agg(F.sum("co2").alias("world_co2"))
    return join_summary(yearly, broadcast_if_small(totals), ["year"]).select(
        *PANEL_KEY,
        "co2",
        growth_pct(F.col("co2"), _previous_year_value("co2", _country_window())).alias(
            "growth_pct"
        ),
        F.sum("co2").over(_country_window()).alias("cumulative_co2"),
        share_pct(F.col("co2"), F.col("world_co2")).alias("share_pct"),
    )


def emission_shock_years(panel: DataFrame) -> DataFrame:
    """Compute year-over-year CO2 change across countries reporting both years; flag years when most declined."""
    lagged = country_years(panel, ["co2"]).withColumn(
        "before", _previous_year_value("co2", _country_window())
    )
    yearly_changes = (
        lagged.where(F.col("before").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(F.col("co2") < F.col("before")).alias("falling"),
            growth_pct(F.sum("co2"), F.sum("before")).alias("change_pct"),
        )
    )
    return yearly_changes.withColumn(
        "broad_drop", 2 * F.col("falling") > F.col("compared")
    )


def country_decline_spells(panel: DataFrame) -> DataFrame:
    """Find each run of consecutive declining years, with its peak, trough and year of recovery to the peak."""
    window = _country_window()
    lagged = country_years(panel, ["co2"]).withColumn(
        "before", _previous_year_value("co2", window)
    )
    is_drop = F.coalesce(F.col("co2") < F.col("before"), F.lit(False))
    with_boundaries = lagged.withColumns(
        {
            "opens": is_drop & ~F.lag(is_drop, 1, False).over(window),
            "closes": is_drop & ~F.lead(is_drop, 1, False).over(window),
        }
    )

    def collect_sorted_by_year(condition: Column, column: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(condition, F.struct("year", F.col(column).alias("co2")))
            )
        )

    per_country = with_boundaries.groupBy(*COUNTRY_KEY).agg(
        collect_sorted_by_year(F.col("opens"), "before").alias("peaks"),
        collect_sorted_by_year(F.col("closes"), "co2").alias("troughs"),
        # Only non-declining years can be the first year of recovery to a peak.
        collect_sorted_by_year(~is_drop, "co2").alias("upturns"),
    )

    def build_spell(peak: Column, trough: Column) -> Column:
        recoveries = F.filter(
            "upturns",
            lambda x: (x["year"] > trough["year"]) & (x["co2"] >= peak["co2"]),
        )
        return F.struct(
            peak["year"].alias("first_year"),
            trough["year"].alias("last_year"),
            peak["co2"].alias("peak_co2"),
            trough["co2"].alias("trough_co2"),
            F.get(recoveries, 0)["year"].alias("recovery_year"),
        )

    return per_country.select(
        *COUNTRY_KEY, F.inline(F.zip_with("peaks", "troughs", build_spell))
    )


def top_polluters_total(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries by total CO2 across all years, with their share of the global total."""
    yearly = country_years(panel, ["co2"])
    totals = yearly.groupBy(*COUNTRY_KEY).agg(
        F.sum("co2").alias("total_co2"), F.count("*").alias("known_years")
    )
    top_n = top_rows(totals, [F.desc("total_co2"), *COUNTRY_KEY], count)
    return top_n.withColumn(
        "share_pct", share_pct(F.col("total_co2"), yearly.agg(F.sum("co2")).scalar())
    )


def top_polluters_per_capita(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return each year's top per-capita emitters, with their previous-year rank among all countries."""
    ranked = rank_within(
        country_years(panel, ["co2_per_capita"]),
        ["year"],
        [F.desc("co2_per_capita"), *COUNTRY_KEY],
    )
    top_n = broadcast_if_small(ranked.where(F.col("place") <= count))
    next_year = F.try_add("year", F.lit(1)).alias("year")
    previous_ranks = ranked.select(
        *COUNTRY_KEY, next_year, F.col("place").cast("int").alias("previous_place")
    )
    joined = top_n.join(
        previous_ranks.join(top_n, list(PANEL_KEY), "left_semi"),
        list(PANEL_KEY),
        "left",
    )
    return joined.select(
        "year",
        F.col("place").cast("int"),
        *COUNTRY_KEY,
        "co2_per_capita",
        "previous_place",
    )


def emission_concentration(panel: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient and top-decile share of CO2 among countries with positive emissions.

    ``gini`` is 0 for equal emissions and nears 1 if one country dominates. The top decile has at least one country.
    """
    ranked = rank_within(
        positive_country_years(panel, ["co2"]), ["year"], [F.desc("co2"), *COUNTRY_KEY]
    )
    co2 = F.col("co2")
    rank = F.col("place")
    country_count = F.col("group_size")
    return ranked.groupBy("year").agg(
        F.count("*").alias("countries"),
        (
            F.sum(co2 * (country_count + 1 - 2 * rank) / country_count) / F.sum(co2)
        ).alias("gini"),
        share_pct(
            F.sum(F.when(rank <= F.ceil(country_count / 10), co2)), F.sum(co2)
        ).alias("top_tenth_pct"),
    )


def improvers_and_worseners(
    panel: DataFrame, first_year: int = 2010, last_year: int = LAST_YEAR
) -> DataFrame:
    """Classify countries by the change in per-capita CO2 between their first and last observation in a period."""
    yearly = country_years(
        filter_year_range(panel, first_year, last_year), ["co2_per_capita"]
    )
    endpoints = yearly.groupBy(*COUNTRY_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("co2_per_capita", "year").alias("first_per_capita"),
        F.max_by("co2_per_capita", "year").alias("last_per_capita"),
    )
    change = F.col("last_per_capita") - F.col("first_per_capita")
    return endpoints.where(F.col("first_year") < F.col("last_year")).withColumns(
        {
            "change_per_year": change / (F.col("last_year") - F.col("first_year")),
            "verdict": F.when(change < 0, "improved")
            .when(change > 0, "worsened")
            .otherwise("unchanged"),
        }
    )


def interpolate_gaps(
    panel: DataFrame,
    measure: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Linearly interpolate a measure for the missing years between each country's observations."""
    window = _country_window()
    observed = country_years(
        filter_year_range(panel, first_year, last_year), [measure]
    ).withColumns(
        {
            "span": F.coalesce(F.lead("year").over(window) - F.col("year"), F.lit(1)),
            "rise": F.lead(measure).over(window) - F.col(measure),
        }
    )
    exploded = observed.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    is_interpolated = F.col("step") > 0
    interpolated_value = F.col(measure) + F.col("rise") * F.col("step") / F.col("span")
    return exploded.select(
        *COUNTRY_KEY,
        (F.col("year") + F.col("step")).alias("year"),
        F.when(is_interpolated, interpolated_value)
        .otherwise(F.col(measure))
        .alias(measure),
        is_interpolated.alias("interpolated"),
        F.when(is_interpolated, F.col("span") - 1).otherwise(0).alias("gap_years"),
    )
