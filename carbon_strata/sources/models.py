"""Save and load tier models as single-row Parquet tables."""

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from carbon_strata.operators.centres import Centre, TierModel
from carbon_strata.operators.features import Scale
from carbon_strata.schemas import build_schema
from carbon_strata.session import create_local_df
from carbon_strata.sources.tables import ParquetTable

_MODEL_SCHEMA = build_schema(
    scale=build_schema(
        features=ArrayType(StringType()),
        factors=ArrayType(DoubleType()),
        points=LongType(),
    ),
    centres=ArrayType(
        build_schema(
            cluster=IntegerType(), position=ArrayType(DoubleType()), weight=LongType()
        )
    ),
)


def save_model(spark: SparkSession, model: TierModel, path: str) -> None:
    """Save the scaling parameters, centroids and cluster IDs, replacing any existing model at ``path``."""
    ParquetTable(spark, path, _MODEL_SCHEMA).replace(
        create_local_df(spark, [asdict(model)], _MODEL_SCHEMA)
    )


def load_model(spark: SparkSession, path: str) -> TierModel:
    """Load the latest model saved at ``path``."""
    row = ParquetTable(spark, path, _MODEL_SCHEMA).read().first()
    if row is None:
        raise FileNotFoundError(f"no tier model at {path}")
    scale = Scale(tuple(row.scale.features), tuple(row.scale.factors), row.scale.points)
    return TierModel(
        scale,
        tuple(Centre(c.cluster, tuple(c.position), c.weight) for c in row.centres),
    )
