"""JSON serialization and deserialization of panel rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbon_strata.functions.missing import is_country_code
from carbon_strata.functions.periods import BATCH_SECONDS, batch_of
from carbon_strata.operators.cleaning import country_rows, nan_to_null
from carbon_strata.schemas import MEASURES, PANEL, PANEL_COLUMNS, PANEL_KEY

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def json_encode_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a standard JSON ``payload`` with all seven keys, using null for missing values."""
    payload = F.to_json(F.struct(*PANEL_COLUMNS), {"ignoreNullFields": "false"})
    return nan_to_null(df).select(payload.alias("payload"))


def json_decode_rows(
    messages: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Parse each ``payload`` and append its panel fields. Requesting fewer columns speeds up parsing.

    A field of the wrong type becomes null, and a malformed payload yields null for every field.
    """
    schema = StructType([field for field in PANEL if field.name in columns])
    parsed = F.from_json(F.col("payload").cast("string"), schema, _JSON_OPTIONS)
    # Use a generator so the payload is parsed once; a projection would reparse it for each filtered field.
    return messages.select("*", F.inline(F.array(parsed)))


def country_messages(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode messages and keep the valid country-year records, with null for missing measures."""
    return country_rows(json_decode_rows(messages, [*PANEL_KEY, *measures]), measures)


def with_batch_id(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add a ``batch_id`` derived from each message's arrival time."""
    return messages.withColumn("batch_id", batch_of(F.col("arrived_at"), batch_seconds))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def get_rejection_reason() -> Column:
    """Return the first validation rule a decoded message fails, or null for a valid country message."""
    all_fields_null = F.coalesce(
        *[F.when(F.col(name).isNotNull(), False) for name in PANEL_COLUMNS], F.lit(True)
    )
    return (
        F.when(payload_bytes() == 0, "empty_payload")
        .when(all_fields_null, "unreadable")
        .when(F.col("country").isNull(), "no_country")
        .when(F.col("year").isNull(), "no_year")
        .when(~is_country_code(F.col("iso_code")), "roll_up")
    )
