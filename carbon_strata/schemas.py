"""Schemas for the panel, topic messages and stored results."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNTRY_KEY = ("country", "iso_code")
PANEL_KEY = (*COUNTRY_KEY, "year")
MEASURES = ("population", "gdp", "co2", "co2_per_capita")

# Composite key that identifies a single write to a result table.
WRITE_KEY = ("batch_id", "processing_time")

PANEL = build_schema(
    country=StringType(),
    year=IntegerType(),
    iso_code=StringType(),
    population=DoubleType(),
    gdp=DoubleType(),
    co2=DoubleType(),
    co2_per_capita=DoubleType(),
)
PANEL_COLUMNS = tuple(PANEL.names)

MESSAGE = build_schema(
    message_id=LongType(),
    producer=StringType(),
    sent_at=TimestampNTZType(),
    arrived_at=TimestampNTZType(),
    payload=BinaryType(),
)

STORED_CLUSTERS = build_schema(
    id=LongType(),
    batch_id=LongType(),
    country=StringType(),
    iso_code=StringType(),
    avg_co2=DecimalType(15, 4),
    avg_co2_per_capita=DecimalType(15, 4),
    avg_gdp=DecimalType(20, 4),
    avg_population=DecimalType(20, 4),
    data_points=IntegerType(),
    first_year=IntegerType(),
    last_year=IntegerType(),
    avg_co2_recent=DecimalType(15, 4),
    cluster=IntegerType(),
    processing_time=TimestampNTZType(),
)

STORED_CLUSTER_STATS = build_schema(
    id=LongType(),
    batch_id=LongType(),
    cluster=IntegerType(),
    num_countries=IntegerType(),
    avg_co2_cluster=DecimalType(15, 4),
    avg_co2_per_capita_cluster=DecimalType(15, 4),
    avg_gdp_cluster=DecimalType(20, 4),
    silhouette_score=DecimalType(10, 6),
    processing_time=TimestampNTZType(),
)

# Maximum length, in characters, of each stored text column.
STORED_TEXT_LENGTHS = {"country": 100, "iso_code": 10}
