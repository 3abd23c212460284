"""Extract the seven-column panel from wide CSV deliveries and load CSV into typed tables."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbon_strata.operators.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    in_years,
    select_panel_columns,
)
from carbon_strata.schemas import PANEL
from carbon_strata.session import run_concurrently, create_local_df
from carbon_strata.sources.csv_files import (
    CsvOutput,
    quarantine_malformed,
    read_csv,
    write_csv,
)
from carbon_strata.sources.folders import workspace
from carbon_strata.sources.tables import ParquetTable


@dataclass(frozen=True)
class ExtractionResult:
    """Input counts and output locations for one :func:`extract_panel` run."""

    input_rows: int
    input_columns: int
    output: CsvOutput
    quarantine_path: str

    def summary(self) -> DataFrame:
        """Return one row with the input and output shapes and the output's year range, country count and size."""
        return (
            self.output.read()
            .agg(
                F.lit(self.input_rows).cast("long").alias("input_rows"),
                F.lit(self.input_columns).alias("input_columns"),
                F.count("*").alias("output_rows"),
                F.lit(len(self.output.schema)).alias("output_columns"),
                F.min("year").alias("min_year"),
                F.max("year").alias("max_year"),
                F.count_distinct("country").alias("countries"),
            )
            .withColumn("output_bytes", self.output.size().scalar())
        )


def extract_panel(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    first_year: int | None = FIRST_YEAR,
    last_year: int | None = LAST_YEAR,
    keep_roll_ups: bool = False,
) -> ExtractionResult:
    """Filter wide CSV input to country rows in the year range and write the panel columns as CSV.

    Overwrites any previous output and writes malformed lines to its ``quarantine`` subdirectory.
    Fails before writing anything if the input or one of the panel columns is missing.
    """
    csv = read_csv(spark, input_path)
    observation = Observation()
    row_filter = in_years(first_year, last_year)
    if not keep_roll_ups:
        row_filter &= F.col("iso_code").isNotNull()
    with workspace(spark, "extract") as temp_dir:
        panel_df, malformed_df = csv.sift(PANEL, row_filter, observation, temp_dir)
        output, quarantine_path = run_concurrently(
            spark,
            [
                lambda: write_csv(select_panel_columns(panel_df), output_path),
                lambda: quarantine_malformed(malformed_df, f"{output_path}/quarantine"),
            ],
        )
    return ExtractionResult(
        observation.get["records"], len(csv.columns), output, quarantine_path
    )


def audit_lines(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    first_year: int | None = FIRST_YEAR,
    last_year: int | None = LAST_YEAR,
) -> DataFrame:
    """Count the lines that :func:`extract_panel` keeps or drops, by file and drop reason."""
    csv = read_csv(spark, input_path)
    lines_df = csv.read_every_line(StructType([PANEL["year"], PANEL["iso_code"]]))
    quarantine_malformed(csv.malformed(), quarantine_path)
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("year").isNull(), "no_year")
        .when(~in_years(first_year, last_year), "out_of_range")
        .when(F.col("iso_code").isNull(), "roll_up")
        .otherwise("extracted")
    )
    return csv.tally(lines_df.withColumn("outcome", outcome), "outcome")


@dataclass(frozen=True)
class LoadedCsv:
    """Result of :func:`load_csv`: the typed ``records`` and a ``columns`` report with one row per column."""

    records: DataFrame
    columns: DataFrame
    quarantine_path: str


def load_csv(spark: SparkSession, input_path: str, output_path: str) -> LoadedCsv:
    """Load CSV input into a Parquet table, inferring the schema from all records."""
    csv = read_csv(spark, input_path)
    with workspace(spark, "load") as temp_dir:
        inferred_cols, malformed_df = csv.infer_columns(temp_dir)
        quarantine_path = quarantine_malformed(
            malformed_df, f"{output_path}/quarantine"
        )
    records_df = csv.inferred_records(inferred_cols)
    table = ParquetTable(spark, output_path, records_df.schema)
    if inferred_cols:
        table.replace(records_df)
    report_schema = "column_no int, column_name string, inferred_type string, non_null bigint, row_count bigint"
    return LoadedCsv(
        table.read(),
        create_local_df(spark, map(asdict, inferred_cols), report_schema),
        quarantine_path,
    )
