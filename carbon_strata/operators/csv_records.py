"""From numbered CSV lines to typed records, with an account of every line left out."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbon_strata.functions import csv_cells

_BYTE_ORDER_MARK = "\ufeff"
_MALFORMED_COLUMNS = ("file_name", "line_no", "line_text")


def header_names(header: str) -> tuple[str, ...]:
    """The column names in a header line."""
    return tuple(next(csv.reader([header.removeprefix(_BYTE_ORDER_MARK)])))


@dataclass(frozen=True)
class InferredColumn:
    """What all records together show about one CSV column."""

    column_no: int
    column_name: str
    inferred_type: str
    non_null: int
    row_count: int


@dataclass(frozen=True)
class CsvLines:
    """The lines (line_id, file_name, line_no, line_text) of CSV files and the names in their header.

    Headers and empty lines are not records, nor are malformed lines, which have surplus cells or an
    unclosed quote. A short line is a record whose absent cells are null. No record spans lines.
    """

    lines: DataFrame
    columns: tuple[str, ...]

    @staticmethod
    def from_lines(lines: DataFrame) -> "CsvLines":
        """Take the names from the first line of the files, which must agree."""
        lowest, highest = (
            lines.where(F.col("line_no") == 1)
            .agg(F.min("line_text"), F.max("line_text"))
            .first()
        )
        if lowest != highest:
            raise ValueError(
                f"the CSV files have different headers: {lowest!r} and {highest!r}"
            )
        return CsvLines(lines, header_names(lowest or ""))

    def is_header(self) -> Column:
        """Whether a line is the header of its file."""
        return F.col("line_no") == 1

    def fault(self) -> Column:
        """Why a line is no record: header, empty_line or malformed. Null for a record."""
        return (
            F.when(self.is_header(), "header")
            .when(F.col("line_text") == "", "empty_line")
            .when(
                ~csv_cells.is_well_formed(F.col("line_text"), len(self.columns)),
                "malformed",
            )
        )

    def malformed(self) -> DataFrame:
        """File name, line number and text of the malformed lines."""
        return self.lines.where(self.fault() == "malformed").select(*_MALFORMED_COLUMNS)

    def tally(self, lines: DataFrame, kind: str) -> DataFrame:
        """Per file and value of the column ``kind``, added to all the lines: ``line_count`` and ``first_line_no``."""
        return lines.groupBy("file_name", kind).agg(
            F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
        )

    def records(self, schema: StructType) -> DataFrame:
        """``line_id`` and the schema's columns, found by name, of every record."""
        return self._read(self._record_lines(), ["line_id"], schema)

    def read_every_line(self, schema: StructType) -> DataFrame:
        """Every line with its ``fault`` and the schema's columns; these mean something only in records."""
        return self._read(
            self.lines.withColumn("fault", self.fault()),
            [*self.lines.columns, "fault"],
            schema,
        )

    def sift(
        self, schema: StructType, wanted: Column, seen: Observation, scratch: str
    ) -> tuple[DataFrame, DataFrame]:
        """The ``wanted`` records and the malformed lines, which cost no scan of their own.

        ``seen`` counts all ``records``. Both frames can be read as long as the folder ``scratch`` is there.
        """
        is_record = F.isnull("malformed")
        rows = self._read(self._lines_to_sift(), ["malformed"], schema)
        counted = rows.observe(seen, F.count_if(is_record).alias("records"))
        return self._set_malformed_apart(counted.where(wanted | ~is_record), scratch)

    def infer_columns(self, scratch: str) -> tuple[list[InferredColumn], DataFrame]:
        """The narrowest type that holds all present cells of each column, double if it has none.

        The malformed lines come with them, as from :meth:`sift`.
        """
        if not self.columns:
            return [], self.malformed()
        width = len(self.columns)
        split = self._lines_to_sift().select(
            "malformed", csv_cells.split_cells(F.col("line_text"), width)
        )
        cells = split.select(
            "malformed",
            F.posexplode(F.array(csv_cells.cell_names(width))).alias(
                "position", "text"
            ),
        )
        # Keeping every line's first cell, even when it is empty, counts the records in the same pass.
        filled = cells.where(F.col("text").isNotNull() | (F.col("position") == 0))
        kinds = filled.withColumn(
            "kind", csv_cells.narrowest_type(F.col("text"))
        ).groupBy("position", "malformed")
        totals = kinds.agg(
            F.max("kind").alias("kind"),
            F.count("kind").alias("present"),
            F.count("*").alias("cells"),
        )
        totals, malformed = self._set_malformed_apart(totals, scratch)

        seen = totals.collect()
        found = {
            position: (csv_cells.INFERRED_TYPES[kind], present)
            for position, kind, present, _ in seen
            if present
        }
        records = sum(count for position, _, _, count in seen if position == 0)
        inferred = [
            InferredColumn(
                position + 1, name, *found.get(position, ("double", 0)), records
            )
            for position, name in enumerate(self.columns)
        ]
        return inferred, malformed

    def inferred_records(self, inferred: Sequence[InferredColumn]) -> DataFrame:
        """All records in the types from :meth:`infer_columns`. A repeated name gets its column number added."""
        cells = self._record_cells()
        typed = [
            csv_cells.parse_inferred_cell(F.col(cell), column.inferred_type)
            for cell, column in zip(cells.columns, inferred)
        ]
        return cells.select(*typed).toDF(*_deduplicate_names(self.columns))

    def _lines_to_sift(self) -> DataFrame:
        """The ``line_text`` of every record, and with an empty one each ``malformed`` line."""
        is_record = F.isnull("fault")
        # Behind a generator, the fault is worked out once rather than wherever it is named.
        lines = self.lines.withColumn("fault", F.explode(F.array(self.fault())))
        return lines.where(is_record | (F.col("fault") == "malformed")).select(
            F.when(~is_record, F.struct("line_id", *_MALFORMED_COLUMNS)).alias(
                "malformed"
            ),
            F.when(is_record, F.col("line_text")).otherwise("").alias("line_text"),
        )

    def _set_malformed_apart(
        self, rows: DataFrame, scratch: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split what came of :meth:`_lines_to_sift`. It is stored by column, so neither part reads the other's."""
        rows.write.parquet(f"{scratch}/sifted")
        stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch}/sifted")
        malformed = (
            stored.where(F.isnotnull("malformed"))
            .select("malformed.*")
            .select(*_MALFORMED_COLUMNS)
        )
        return stored.where(F.isnull("malformed")).drop("malformed"), malformed

    def _record_lines(self) -> DataFrame:
        return self.lines.where(self.fault().isNull())

    def _record_cells(self) -> DataFrame:
        width = len(self.columns)
        split = self._record_lines().select(
            csv_cells.split_cells(F.col("line_text"), width)
        )
        return split.select(*csv_cells.cell_names(width))

    def _read(
        self, lines: DataFrame, keep: Sequence[str], schema: StructType
    ) -> DataFrame:
        header = self.columns or tuple(schema.names)
        absent = [name for name in schema.names if name not in header]
        if absent:
            raise ValueError(f"the CSV header lacks the columns {', '.join(absent)}")
        positions = [header.index(name) for name in schema.names]
        cells = csv_cells.cell_names(max(positions) + 1)
        values = [
            csv_cells.parse_cell(F.col(cells[position]), field.dataType).alias(
                field.name
            )
            for position, field in zip(positions, schema)
        ]
        return lines.select(
            *keep, csv_cells.split_cells(F.col("line_text"), len(cells))
        ).select(*keep, *values)


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    taken: dict[str, str] = {}
    for number, name in enumerate(names, start=1):
        while not name or name.lower() in taken:
            name = f"{name}_{number}"
        taken[name.lower()] = name
    return list(taken.values())
