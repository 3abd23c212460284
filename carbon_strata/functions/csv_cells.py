"""Column expressions for validating CSV lines and parsing their cells.

Spark handles the splitting, but it cannot distinguish a short line (a valid record) from a malformed
line with extra cells or an unclosed quote, and it supports only one missing-value marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

from carbon_strata.functions.missing import null_if_nan

# Strings parsed as null. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"


def is_well_formed(line: Column, max_cells: int) -> Column:
    """Check that a line has at most ``max_cells`` cells and no unclosed quoted cell."""
    matches_pattern = line.rlike(
        rf"\A{_CELL}(?:,{_CELL}){{0,{max(max_cells - 1, 0)}}}+\z"
    )
    return F.when(line.contains('"'), matches_pattern).otherwise(
        F.substring_index(line, ",", max_cells) == line
    )


def cell_names(num_cells: int) -> list[str]:
    """Return the column names that :func:`split_cells` uses for the first ``num_cells`` cells."""
    return [f"cell_{index}" for index in range(num_cells)]


def split_cells(line: Column, num_cells: int) -> Column:
    """Split a line's first ``num_cells`` cells into string columns, with null for empty or absent cells.

    Uses a Spark generator to block predicate pushdown, so downstream filters do not re-parse the line.
    """
    # Prepend an empty cell because Spark's parser may treat a leading U+FEFF as a byte order mark.
    schema = ", ".join(f"{name} string" for name in ("_lead", *cell_names(num_cells)))
    return F.inline(
        F.array(F.from_csv(F.concat(F.lit(","), line), schema, {"escape": '"'}))
    )


def is_present(cell: Column) -> Column:
    """Check that a cell is not a missing-value marker."""
    return ~cell.isin(*MISSING_MARKERS)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is missing or not a valid literal of that type."""
    if isinstance(data_type, IntegralType):
        return F.when(cell.rlike(_INTEGER), cell.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(cell.rlike(_NUMBER), cell.try_cast(data_type))
    return F.when(is_present(cell), cell)


def parse_inferred_cell(cell: Column, inferred_type: str) -> Column:
    """Parse a cell known to be missing or valid for ``inferred_type``. Faster than :func:`parse_cell`."""
    if inferred_type == "string":
        return F.when(is_present(cell), cell)
    value = cell.try_cast(inferred_type)
    return null_if_nan(value) if inferred_type == "double" else value


def narrowest_type(cell: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a cell, or null if it is missing."""
    is_long = F.when(cell.rlike(_INTEGER), cell.try_cast("bigint")).isNotNull()
    return F.when(
        is_present(cell), F.when(is_long, 0).when(cell.rlike(_NUMBER), 1).otherwise(2)
    )
