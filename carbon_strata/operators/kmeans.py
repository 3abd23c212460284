"""Reproducible K-means fitting with non-empty clusters numbered in ascending order."""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import has_multiple_values
from carbon_strata.operators.centres import Centre, TierModel, run_lloyd_iterations
from carbon_strata.operators.features import Scale, assemble_features, scale_features
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.session import materialize, run_concurrently
from carbon_strata.sources.folders import workspace

# An extreme outlier compresses all other scaled points, so MLlib's default of 1e-4 would converge prematurely.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. Clusters are numbered by the ascending mean of the ``order_by`` SQL expression."""

    k: int = 3
    seed: int = 42
    max_iterations: int = 100
    order_by: str = "avg_co2"

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError(f"k must be at least 2, not {self.k}")


DEFAULT_KMEANS = KMeansSettings()


def fit_tiers(
    points: DataFrame,
    scale: Scale,
    settings: KMeansSettings = DEFAULT_KMEANS,
    vectors: DataFrame | None = None,
) -> TierModel:
    """Fit K-means to countries with finite features. ``points`` is read several times, so materialize it.

    The model has k non-empty clusters, or one per distinct point if there are fewer. With fewer than
    k rows it has no centres. Ties in cluster order are broken by the smallest country name. Pass
    precomputed ``vectors`` to reuse them across fits of the same points.
    """
    if scale.points < settings.k:
        return TierModel(scale, ())
    centres = _mllib_centres(
        _assemble_scaled_vectors(points, scale) if vectors is None else vectors,
        scale,
        settings,
    )
    model = _renumber_centres(TierModel(scale, centres), points, settings)
    # MLlib may initialize fewer than k centres or leave a cluster empty, and reseeding one may empty another.
    for _ in range(2 * settings.k):
        outlier = (
            _farthest_point(model, points) if len(model.centres) < settings.k else None
        )
        if outlier is None:
            break
        reseeded_model = replace(
            model, centres=(*model.centres, Centre(len(model.centres), outlier))
        )
        _, refined_model = run_lloyd_iterations(
            reseeded_model, points, settings.max_iterations
        )
        model = _renumber_centres(refined_model, points, settings)
    return model


def fit_tiers_by_group(
    points: DataFrame,
    group: str,
    scales: Mapping[Hashable, Scale],
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> dict[Hashable, TierModel]:
    """Fit a separate model for each group. Each fit is distributed, so a group may be of any size.

    With multiple groups, the points are first written partitioned by group so each fit scans only its partition.
    """
    if len(scales) < 2:
        return {
            key: fit_tiers(points.where(F.col(group) == key), scale, settings)
            for key, scale in scales.items()
        }
    spark = points.sparkSession
    with workspace(spark, "points") as temp_dir:
        points.where(F.col(group).isin(list(scales))).write.partitionBy(group).parquet(
            f"{temp_dir}/by-group"
        )
        staged = spark.read.schema(points.schema).parquet(f"{temp_dir}/by-group")
        fits = [
            partial(fit_tiers, staged.where(F.col(group) == key), scale, settings)
            for key, scale in scales.items()
        ]
        return dict(zip(scales, run_concurrently(spark, fits)))


def fit_variants(
    points: DataFrame, scale: Scale, variants: Mapping[Hashable, KMeansSettings]
) -> dict[Hashable, TierModel]:
    """Fit one model per settings variant concurrently, assembling the feature vectors only once."""
    vectors = _assemble_scaled_vectors(points, scale)
    fits = [
        partial(fit_tiers, points, scale, settings, vectors)
        for settings in variants.values()
    ]
    return dict(zip(variants, run_concurrently(points.sparkSession, fits)))


def _assemble_scaled_vectors(points: DataFrame, scale: Scale) -> DataFrame:
    # A seeded fit is only reproducible with the same partitioning and row order, so derive both from the
    # data alone. The square root lets both the number and the size of tasks grow with the input.
    num_partitions = max(1, math.ceil(math.sqrt(scale.points / 1000)))
    repartitioned = points.repartition(
        num_partitions, *COUNTRY_KEY
    ).sortWithinPartitions(*COUNTRY_KEY)
    assembler = VectorAssembler(inputCols=list(scale.features), outputCol="features")
    return assembler.transform(
        materialize(scale_features(repartitioned, scale).select(*scale.features))
    )


def _mllib_centres(
    vectors: DataFrame, scale: Scale, settings: KMeansSettings
) -> tuple[Centre, ...]:
    # Setting the solver explicitly avoids the extra pass MLlib makes to choose one.
    kmeans = KMeans(
        k=settings.k,
        seed=settings.seed,
        maxIter=settings.max_iterations,
        tol=_TOLERANCE,
        solver="row",
    )
    return tuple(
        Centre(
            cluster,
            tuple(
                float(x) / factor if factor else 0.0
                for x, factor in zip(centre, scale.factors)
            ),
        )
        for cluster, centre in enumerate(kmeans.fit(vectors).clusterCenters())
    )


def _renumber_centres(
    model: TierModel, points: DataFrame, settings: KMeansSettings
) -> TierModel:
    """Drop empty clusters, weight the remaining centres by size and renumber them by ascending ``order_by`` mean."""
    cluster_stats = (
        model.assign(points)
        .groupBy("cluster")
        .agg(
            F.avg(F.expr(settings.order_by)).alias("level"),
            F.min("country").alias("name"),
            F.count("*").alias("members"),
        )
    )
    ranked = sorted(
        cluster_stats.collect(), key=lambda row: (row.level, row.name, row.cluster)
    )
    updates = {
        row.cluster: {"cluster": tier, "weight": row.members}
        for tier, row in enumerate(ranked)
    }
    centres = [
        replace(centre, **updates[centre.cluster])
        for centre in model.centres
        if centre.cluster in updates
    ]
    return replace(model, centres=tuple(centres))


def _farthest_point(model: TierModel, points: DataFrame) -> tuple[float, ...] | None:
    """Return the point farthest from its centre among clusters with multiple distinct points, or None."""
    assigned = assemble_features(model.assign(points), model.scale.features)
    clusters = assigned.groupBy("cluster").agg(
        has_multiple_values("features").alias("is_mixed"),
        F.max(F.struct("distance", "features")).alias("farthest"),
    )
    outliers = (
        clusters.where(F.col("is_mixed") & (F.col("farthest.distance") > 0))
        .select("farthest.*")
        .collect()
    )
    return tuple(max(outliers).features) if outliers else None
