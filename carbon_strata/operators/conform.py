"""Conform results to the storage schema without string truncation or numeric overflow."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from carbon_strata.schemas import STORED_TEXT_LENGTHS

_TOO_LONG_REASONS = {"country": "name_too_long", "iso_code": "code_too_long"}


def _cast_numeric_columns(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Build casts to the schema's numeric types. Decimals round half away from zero; overflow yields null."""
    numeric_fields = [
        field
        for field in schema
        if field.name in df.columns and isinstance(field.dataType, NumericType)
    ]
    return {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in numeric_fields
    }


def reject_reason(df: DataFrame, schema: StructType) -> Column:
    """Return a row's first schema violation, or null if the row is valid. Null values are allowed."""
    overflows = [
        F.col(name).isNotNull() & cast_col.isNull()
        for name, cast_col in _cast_numeric_columns(df, schema).items()
    ]
    text_cols = [name for name in _TOO_LONG_REASONS if name in df.columns]
    too_long = [
        F.when(F.length(name) > STORED_TEXT_LENGTHS[name], _TOO_LONG_REASONS[name])
        for name in text_cols
    ]
    return F.coalesce(*too_long, F.when(reduce(or_, overflows), "number_out_of_range"))


def result_schema_conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast numeric columns to the schema's types (null on overflow) and add a ``reject_reason`` column."""
    return df.withColumns(
        {
            **_cast_numeric_columns(df, schema),
            "reject_reason": reject_reason(df, schema),
        }
    )
