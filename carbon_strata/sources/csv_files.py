"""Read CSV with a header from plain files or a Parquet table of raw lines, and write CSV output."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from carbon_strata.functions.missing import column_named, present_value
from carbon_strata.operators.csv_records import CsvLines, header_names
from carbon_strata.session import materialize
from carbon_strata.sources.folders import OutputFolder, VersionedFolder

ROWS_PER_FILE = 2_000_000

# Escape quotes by doubling them, preserve whitespace, and treat only empty fields as null.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str) -> CsvLines:
    """Read CSV input with a common header. Raises if there is no input at ``path``.

    The path can be a CSV file, a directory or glob of CSV files, a directory written by :func:`write_csv`,
    or, if it ends in ``.parquet``, a table of lines (line_id, file_name, line_no, line_text).
    """
    if path.rstrip("/").endswith(".parquet"):
        return CsvLines.from_lines(spark.read.parquet(path))
    output = OutputFolder(spark, path)
    return _PlainFiles.open(spark, [output.pattern if output.names() else path])


class _PlainFiles(CsvLines):
    """CSV files read in parallel blocks, where each line has a position in its block but no line number.

    Line numbers are computed only for the few lines that appear in a report. Repeated header lines,
    such as those in concatenated files, are treated as headers.
    """

    @classmethod
    def open(cls, spark: SparkSession, paths: list[str]) -> "_PlainFiles":
        file_name = F.col("_metadata.file_path")
        block = F.col("_metadata.file_block_start")
        line_id = F.struct(
            file_name,
            block.alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
        # Split lines on LF only. Strip the CR of a CRLF ending, but preserve any CR inside a field.
        value = F.col("value")
        text = F.when(
            value.endswith("\r"), F.left(value, F.length(value) - 1)
        ).otherwise(value)
        df = spark.read.text(paths, lineSep="\n").select(
            line_id.alias("line_id"),
            file_name.alias("file_name"),
            text.alias("line_text"),
        )
        header = df.where(F.col("line_id.block") == 0).first()
        if header is None:
            raise FileNotFoundError(f"no CSV lines at {', '.join(paths)}")
        files = cls(
            df.withColumn("is_header", F.col("line_text") == header.line_text),
            header_names(header.line_text),
        )
        first_lines_df = files._irregular_lines.where(F.col("line_no") == 1)
        mismatch = first_lines_df.where(~F.col("fault").eqNullSafe("header")).first()
        if mismatch:
            raise ValueError(
                f"the CSV files {header.file_name} and {mismatch.file_name} have different headers"
            )
        return files

    def is_header(self) -> Column:
        return F.col("is_header")

    def malformed(self) -> DataFrame:
        return self._irregular_lines.where(F.col("fault") == "malformed").drop("fault")

    def tally(self, lines_df: DataFrame, group_col: str) -> DataFrame:
        # Position IDs are nondeterministic across scans, so materialize everything needed from a single scan.
        counts_df = materialize(
            lines_df.groupBy("file_name", "line_id.block", group_col).agg(
                F.count("*").alias("line_count"), F.min("line_id.place").alias("place")
            )
        )
        blocks_df = counts_df.groupBy("file_name", "block").agg(
            F.sum("line_count").alias("size"), F.min("place").alias("start")
        )
        lines_before = F.sum("size").over(
            Window.partitionBy("file_name").orderBy("block")
        ) - F.col("size")
        offsets_df = blocks_df.select(
            "file_name", "block", (lines_before - F.col("start") + 1).alias("shift")
        )
        return (
            counts_df.join(offsets_df, ["file_name", "block"])
            .groupBy("file_name", group_col)
            .agg(
                F.sum("line_count").alias("line_count"),
                F.min(F.col("place") + F.col("shift")).alias("first_line_no"),
            )
        )

    def _lines_to_sift(self) -> DataFrame:
        # Malformed lines were already identified during header validation.
        return self._record_lines().select(
            F.lit(None).cast("string").alias("malformed"), "line_text"
        )

    def _set_malformed_apart(
        self, df: DataFrame, scratch_path: str
    ) -> tuple[DataFrame, DataFrame]:
        return df.drop("malformed"), self.malformed()

    @cached_property
    def _irregular_lines(self) -> DataFrame:
        """All header and malformed lines with line numbers, plus each file's first other line with a null ``fault``."""
        line = F.struct("line_id", "line_text", self.fault().alias("fault"))
        flagged_df = self.lines.withColumn(
            "line", F.when(self.fault().isin("header", "malformed"), line)
        )
        numbered_df = self.tally(flagged_df, "line").withColumnRenamed(
            "first_line_no", "line_no"
        )
        return materialize(
            numbered_df.select("file_name", "line_no", "line.line_text", "line.fault")
        )


def quarantine_malformed(malformed_df: DataFrame, path: str) -> str:
    """Write malformed lines, with file name and line number, to Parquet and return the output path."""
    return VersionedFolder(malformed_df.sparkSession, path).replace(
        malformed_df.write.parquet
    )


@dataclass(frozen=True)
class CsvOutput:
    """A handle to the CSV output in a directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read back the written rows, treating only empty fields as null."""
        reader = self.spark.read.schema(self.schema).options(**_CSV_WRITE_OPTIONS)
        pattern = OutputFolder(self.spark, self.path).pattern
        return reader.csv(
            pattern,
            multiLine=True,
            positiveInf="inf",
            negativeInf="-inf",
            mode="FAILFAST",
        )

    def size(self) -> DataFrame:
        """Return one row with the total size in ``bytes``, using only the file listing."""
        files_df = self.spark.read.format("binaryFile").load(
            OutputFolder(self.spark, self.path).pattern
        )
        return files_df.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))


def write_csv(df: DataFrame, path: str) -> CsvOutput:
    """Write a DataFrame as CSV files with headers, replacing the directory's previous output."""
    formatted_df = df.select(
        *[_to_csv_column(field).alias(field.name) for field in df.schema]
    )
    writer = formatted_df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **_CSV_WRITE_OPTIONS
    )
    output = OutputFolder(df.sparkSession, path)
    output.replace(writer.csv)
    return CsvOutput(df.sparkSession, output.path, df.schema)


def _to_csv_column(field: StructField) -> Column:
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.replace(
            present_value(field).cast("string"), F.lit("Infinity"), F.lit("inf")
        )
    return column_named(field.name)
