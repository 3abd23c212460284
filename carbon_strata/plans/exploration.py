"""Exploratory analysis of the wide source table: missing values, entities and measure distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.operators import entities, missingness, statistics
from carbon_strata.operators.cleaning import (
    LAST_YEAR,
    filter_year_range,
    in_years,
    nan_to_null,
)
from carbon_strata.operators.missingness import Stage
from carbon_strata.schemas import MEASURES, PANEL_COLUMNS
from carbon_strata.session import new_scratch_path
from carbon_strata.sources import datasets
from carbon_strata.sources.csv_files import write_csv

# Population data is mostly available from 1800 onwards, and GDP from 1950 onwards.
POPULATION_SINCE = 1800
GDP_SINCE = 1950


def _build_stages(table: DataFrame, *names: str) -> list[Stage]:
    """Build the named filter stages, or all stages if no names are given."""
    in_population_range = in_years(POPULATION_SINCE)
    in_analysis_range = in_years(GDP_SINCE, LAST_YEAR)
    stages = [
        Stage("raw", F.lit(True), table.columns),
        Stage("since_1800", in_population_range, table.columns),
        Stage("seven_columns", in_population_range, PANEL_COLUMNS),
        Stage(
            "countries_only",
            in_population_range & F.col("iso_code").isNotNull(),
            PANEL_COLUMNS,
        ),
        Stage("since_1950", in_years(GDP_SINCE), PANEL_COLUMNS),
        Stage("until_2022", in_analysis_range, PANEL_COLUMNS),
        Stage(
            "complete",
            in_analysis_range & missingness.has_no_missing_values(table, PANEL_COLUMNS),
            PANEL_COLUMNS,
        ),
    ]
    return [stage for stage in stages if not names or stage.name in names]


def _load_analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel for the years with GDP coverage, including aggregate entities."""
    return filter_year_range(datasets.panel(spark, data_dir), GDP_SINCE, LAST_YEAR)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's shape, missing values, entity count and year range at each of the seven filter stages."""
    table = datasets.read_wide_table(spark, data_dir)
    return missingness.stage_report(table, _build_stages(table))


def export_exploration_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel from 1950 onwards to CSV, keeping aggregate entities and missing values, and read it back."""
    panel = filter_year_range(datasets.panel(spark, data_dir), GDP_SINCE, None)
    return write_csv(panel, new_scratch_path(spark, "exploration-panel")).read()


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's name, type and count of non-missing values."""
    return missingness.table_info(datasets.read_wide_table(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows from 1950 to 2022, ordered by all columns."""
    return entities.preview(
        nan_to_null(_load_analysis_panel(spark, data_dir)), PANEL_COLUMNS
    )


def missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incomplete columns by missing percentage, highest first, at four filter stages."""
    table = datasets.read_wide_table(spark, data_dir)
    return missingness.missing_ranking(
        table, _build_stages(table, "raw", "since_1800", "seven_columns", "since_1950")
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing values per panel column since 1950, with and without the latest years, which lack GDP."""
    panel = datasets.panel(spark, data_dir)
    return missingness.missing_summary(
        panel, _build_stages(panel, "since_1950", "until_2022")
    )


def missing_by_year_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows with missing population in each ten-year bin."""
    return missingness.missing_by_year_bin(
        datasets.panel(spark, data_dir), "population"
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with and without GDP for each year from 1950 onwards."""
    return missingness.coverage_by_year(
        filter_year_range(datasets.panel(spark, data_dir), GDP_SINCE, None), "gdp"
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, comparing all columns."""
    return entities.duplicate_row_count(datasets.read_wide_table(spark, data_dir))


def aggregate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aggregate entities (names without an ISO code) from 1800 onwards."""
    return entities.aggregate_entities(
        filter_year_range(datasets.panel(spark, data_dir), POPULATION_SINCE, None)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per country name from 1950 to 2022, most frequent first."""
    return entities.value_counts(_load_analysis_panel(spark, data_dir), "country")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for per-capita CO2, CO2 and GDP from 1950 to 2022."""
    return statistics.describe_numeric(
        _load_analysis_panel(spark, data_dir), ["co2_per_capita", "co2", "gdp"]
    )


def approx_quartiles_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every double column in a single pass."""
    table = datasets.read_wide_table(spark, data_dir)
    return statistics.approx_quartiles(table, statistics.get_double_columns(table))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the four measures from 1950 to 2022."""
    return statistics.correlation_matrix(
        _load_analysis_panel(spark, data_dir), MEASURES
    )


def feature_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and correlation with CO2 for all other double columns, over countries from 1800 onwards."""
    table = datasets.read_wide_table(spark, data_dir)
    countries = table.where(in_years(POPULATION_SINCE) & F.col("iso_code").isNotNull())
    candidates = [
        name for name in statistics.get_double_columns(table) if name != "co2"
    ]
    return statistics.compute_target_correlations(countries, "co2", candidates)


def top_countries_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities by mean CO2 from 1950 to 2022, including aggregates."""
    return entities.top_countries_by_mean(_load_analysis_panel(spark, data_dir))


def panel_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country-year keys and count the distinct versions of each."""
    return entities.panel_key_conflicts(datasets.panel(spark, data_dir))


def name_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and ISO codes that do not map one-to-one, which splits a country across several profiles."""
    return entities.name_code_conflicts(datasets.panel(spark, data_dir))


def per_capita_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year whose per-capita CO2 differs from CO2 divided by population by more than 1%."""
    return entities.per_capita_consistency(datasets.panel(spark, data_dir))
