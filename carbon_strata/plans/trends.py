"""Query plans for emission trends, top emitters and the relationship between emissions and GDP."""

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.operators import economy, trends
from carbon_strata.sources import datasets


def global_co2_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global CO2 per year, with year-over-year growth and a cumulative total."""
    return trends.global_co2_growth(datasets.panel(spark, data_dir))


def country_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CO2 per country and year, with growth, cumulative total and share of that year's total."""
    return trends.country_yearly_trend(datasets.panel(spark, data_dir))


def emission_shock_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the years in which most countries emitted less than in the previous year."""
    return trends.emission_shock_years(datasets.panel(spark, data_dir))


def country_decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's periods of consecutive emission declines, with the recovery year."""
    return trends.country_decline_spells(datasets.panel(spark, data_dir))


def top_polluters_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by total CO2 across all years."""
    return trends.top_polluters_total(datasets.panel(spark, data_dir))


def top_polluters_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten per-capita emitters for each year, with their previous year's rank."""
    return trends.top_polluters_per_capita(datasets.panel(spark, data_dir))


def improvers_and_worseners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify countries by their change in per-capita CO2 from 2010 to 2022."""
    return trends.improvers_and_worseners(datasets.panel(spark, data_dir))


def fill_gdp_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's GDP from 1900 to 2022, interpolating gaps between known values."""
    return trends.interpolate_gaps(datasets.panel(spark, data_dir), "gdp")


def gdp_co2_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of CO2 on GDP across countries for each year."""
    return economy.gdp_co2_regression(datasets.panel(spark, data_dir))


def wealth_quintile_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CO2 per capita and per unit of GDP by year and GDP-per-capita quintile."""
    return economy.wealth_quintile_efficiency(datasets.panel(spark, data_dir))


def growth_decoupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the decoupling of emissions from GDP growth for each country and decade."""
    return economy.growth_decoupling(datasets.panel(spark, data_dir))


def co2_from_gdp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CO2 since 2010 with predictions from a GDP and population model trained on earlier years."""
    return economy.co2_from_gdp_model(datasets.panel(spark, data_dir))


def emission_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's CO2 change per decade into population, wealth and carbon intensity effects."""
    return economy.decompose_emission_changes(datasets.panel(spark, data_dir))


def emission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient and top-decile share of country emissions for each year."""
    return trends.emission_concentration(datasets.panel(spark, data_dir))
