"""Upsert CSV deliveries into a panel table with one row per country and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from carbon_strata.operators.cleaning import drop_null_keys, nan_to_null
from carbon_strata.schemas import MEASURES, PANEL, PANEL_KEY, build_schema
from carbon_strata.sources.csv_files import quarantine_malformed, read_csv
from carbon_strata.sources.tables import KeyedTable

_MERGED_PANEL = StructType(
    [*PANEL, *build_schema(outcome=StringType(), previous_co2=DoubleType())]
)


def panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the panel table keyed by country, code and year, with each row's last merge outcome and previous CO2."""
    return KeyedTable(spark, path, _MERGED_PANEL, PANEL_KEY)


def load_base(table: KeyedTable, panel_df: DataFrame) -> None:
    """Overwrite the table with a base panel, deduplicating keys by taking the maximum of each measure."""
    base_df = (
        nan_to_null(drop_null_keys(panel_df))
        .groupBy(*PANEL_KEY)
        .agg(*[F.max(name).alias(name) for name in MEASURES])
    )
    table.replace(
        base_df.withColumns({"outcome": F.lit("kept"), "previous_co2": F.col("co2")})
    )


def merge_delivery(
    spark: SparkSession, table: KeyedTable, input_path: str, quarantine_path: str
) -> None:
    """Upsert a CSV delivery. The last record for each key overwrites all four measures, even with nulls.

    Every row's outcome is recomputed, so the whole table is rewritten from a single full outer join.
    """
    csv = read_csv(spark, input_path)
    latest_values = F.struct(
        *[F.max_by(name, "line_id").alias(name) for name in MEASURES]
    )
    incoming_df = (
        drop_null_keys(csv.records(PANEL))
        .groupBy(*PANEL_KEY)
        .agg(latest_values.alias("new"))
    )
    quarantine_malformed(csv.malformed(), quarantine_path)

    existing_df = table.read().select(*PANEL_KEY, F.struct(*MEASURES).alias("held"))
    outcome = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("held") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged_measures = {name: F.coalesce("new", "held")[name] for name in MEASURES}
    joined_df = existing_df.join(incoming_df, list(PANEL_KEY), "full")
    table.replace(
        joined_df.withColumns(
            {**merged_measures, "outcome": outcome, "previous_co2": F.col("held.co2")}
        )
    )
