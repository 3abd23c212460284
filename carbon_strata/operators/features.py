"""Features used to cluster countries, and their scaling to unit standard deviation."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Total emissions, per-capita emissions and population. GDP is required for each country but is not a feature.
FEATURES = ("avg_co2", "avg_co2_per_capita", "avg_population")

# Means of identical values can differ by floating-point error. Once scaled, that noise would determine the tiers.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scale:
    """Per-feature scaling factors, fitted on ``points`` rows.

    Each factor is the inverse of the sample standard deviation, or 0 for a constant feature. No centring is applied.
    """

    features: tuple[str, ...]
    factors: tuple[float, ...]
    points: int

    def scaled(self) -> list[Column]:
        """Return a column expression for each scaled feature."""
        return [
            F.col(name).cast("double") * factor
            for name, factor in zip(self.features, self.factors)
        ]

    def only(self, features: Sequence[str]) -> "Scale":
        """Return this scale restricted to the given features."""
        factors = dict(zip(self.features, self.factors))
        return Scale(
            tuple(features), tuple(factors[name] for name in features), self.points
        )


def _factor(feature: str) -> Column:
    value = F.col(feature).cast("double")
    has_variance = F.max(value) - F.min(value) > _NOISE_TOLERANCE * F.abs(F.max(value))
    return F.coalesce(
        F.when(has_variance, F.try_divide(F.lit(1.0), F.stddev_samp(value))), F.lit(0.0)
    )


def _scale_aggregates(features: Sequence[str]) -> list[Column]:
    return [
        F.array(*map(_factor, features)).alias("factors"),
        F.count("*").alias("points"),
    ]


def fit_scale(df: DataFrame, features: Sequence[str] = FEATURES) -> Scale:
    """Fit the factors that scale each feature to unit standard deviation."""
    stats = df.agg(*_scale_aggregates(features)).first()
    return Scale(tuple(features), tuple(stats.factors), stats.points)


def fit_scales_by_group(
    df: DataFrame, group_col: str, features: Sequence[str] = FEATURES
) -> dict[Hashable, Scale]:
    """Fit one scale per group in a single pass. Intended for low-cardinality columns such as decade."""
    stats = df.groupBy(group_col).agg(*_scale_aggregates(features)).collect()
    return {
        row[group_col]: Scale(tuple(features), tuple(row.factors), row.points)
        for row in stats
    }


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a ``features`` column holding the unscaled features as an array of doubles."""
    return df.withColumn(
        "features", F.array(*[F.col(name).cast("double") for name in features])
    )


def scale_features(df: DataFrame, scale: Scale) -> DataFrame:
    """Replace each feature column with its scaled value."""
    return df.withColumns(dict(zip(scale.features, scale.scaled())))
