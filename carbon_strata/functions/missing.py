"""Helpers for missing and non-finite values. After ingestion, missing values are always null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# After a JSON round trip, a missing country code appears as a quoted or unquoted NaN.
MISSING_CODE_TEXTS = ("NaN", '"NaN"')


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def present_value(field: StructField) -> Column:
    """Return the column for a field of any type, replacing floating-point NaN with null."""
    value = column_named(field.name)
    return (
        null_if_nan(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def is_country_code(iso_code: Column) -> Column:
    """Check that a code identifies a country rather than a roll-up such as World. Never returns null."""
    return iso_code.isNotNull() & ~iso_code.isin(*MISSING_CODE_TEXTS)
