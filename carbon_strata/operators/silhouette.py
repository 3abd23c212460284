"""Silhouette scores using squared Euclidean distance, computed without pairwise comparisons.

The mean squared distance from a point to a cluster is its squared distance to the cluster's mean
plus the cluster's variance. One pass therefore computes these moments and a second scores every point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import stable_mean, has_multiple_values
from carbon_strata.operators.features import FEATURES, Scale
from carbon_strata.operators.groups import salted_join


def silhouette_score(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the ``points`` and ``clusters`` counts and mean ``silhouette`` for each group of stored rows.

    Rows with missing features are dropped, and features are scaled to unit standard deviation within the
    group. A point in a singleton cluster scores 0, as does one at distance 0 from both its own and
    another cluster. The silhouette is null for a group with only one cluster.
    """
    dims = [f"x{index}" for index in range(len(features))]
    coordinates = [
        F.col(name).cast("double").alias(dim) for name, dim in zip(features, dims)
    ]
    points = df.dropna(subset=list(features)).select(*keys, "cluster", *coordinates)
    moments = _compute_cluster_moments(points, keys, dims)
    return _compute_mean_silhouette(
        salted_join(points, moments, [*keys, "cluster"]), keys, dims
    )


def compute_fitted_silhouettes(
    df: DataFrame, group: str, scales: Mapping[int, Scale]
) -> dict[int, float | None]:
    """Compute the silhouette for a small number of groups, using the scale each was fitted with."""
    if not scales:
        return {}
    features = next(iter(scales.values())).features
    dims = [f"x{index}" for index in range(len(features))]
    points = df.select(
        group,
        "cluster",
        *[F.col(name).cast("double").alias(dim) for name, dim in zip(features, dims)],
    )
    factor_map = F.create_map(
        *[
            F.lit(item)
            for key, scale in scales.items()
            for item in (key, list(scale.factors))
        ]
    )
    factors = factor_map.cast("map<bigint, array<double>>")[F.col(group)]
    joined = points.join(
        F.broadcast(_compute_cluster_moments(points, [group], dims, factors)),
        [group, "cluster"],
    )
    return dict(
        _compute_mean_silhouette(joined, [group], dims)
        .select(group, "silhouette")
        .collect()
    )


def _compute_mean_silhouette(
    points_with_moments: DataFrame, keys: Sequence[str], dims: Sequence[str]
) -> DataFrame:
    def mean_squared_distance(cluster: Column) -> Column:
        squared_diffs = [
            F.pow((F.col(dim) - cluster[dim]) * F.col(f"{dim}_factor"), 2)
            for dim in dims
        ]
        return sum(squared_diffs, cluster["spread"])

    distances = points_with_moments.select(
        *keys,
        (F.size("others") + 1).alias("clusters"),
        F.try_divide(
            mean_squared_distance(F.col("own")) * F.col("size"), F.col("size") - 1
        ).alias("within"),
        F.array_min(F.transform("others", mean_squared_distance)).alias("between"),
    )
    score = F.try_divide(
        F.col("between") - F.col("within"), F.greatest("within", "between")
    )
    return distances.groupBy(*keys).agg(
        F.count("*").alias("points"),
        F.max("clusters").alias("clusters"),
        F.when(F.max("clusters") > 1, F.avg(F.coalesce(score, F.lit(0.0)))).alias(
            "silhouette"
        ),
    )


def _compute_cluster_moments(
    points: DataFrame,
    keys: Sequence[str],
    dims: Sequence[str],
    scale_factors: Column | None = None,
) -> DataFrame:
    """Return each cluster's size, scale factors, and mean and scaled variance for itself (``own``) and the ``others``.

    Factors come from the ``scale_factors`` array if provided; otherwise they are computed per group.
    """
    cluster_stats = points.groupBy(*keys, "cluster").agg(
        F.count("*").alias("size"),
        *[stable_mean(dim).alias(dim) for dim in dims],
        *[
            F.when(has_multiple_values(dim), F.var_pop(dim))
            .otherwise(0.0)
            .alias(f"{dim}_variance")
            for dim in dims
        ],
    )
    window = Window.partitionBy(*keys)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("size")).over(window) / F.sum("size").over(window)

    def get_scale_factor(dim: str) -> Column:
        if scale_factors is not None:
            return scale_factors[dims.index(dim)]
        # Subtract the minimum cluster mean so that a constant feature has a variance of exactly 0.
        offset = F.col(dim) - F.min(dim).over(window)
        variance = weighted_mean(
            F.col(f"{dim}_variance") + F.pow(offset - weighted_mean(offset), 2)
        )
        return F.coalesce(F.try_divide(F.lit(1.0), F.sqrt(variance)), F.lit(0.0))

    with_factors = cluster_stats.withColumns(
        {f"{dim}_factor": get_scale_factor(dim) for dim in dims}
    )
    scaled_variance = sum(
        F.col(f"{dim}_variance") * F.pow(f"{dim}_factor", 2) for dim in dims
    )
    moments = with_factors.withColumn(
        "own", F.struct("cluster", *dims, scaled_variance.alias("spread"))
    )
    other_clusters = F.filter(
        F.collect_list("own").over(window),
        lambda other: other["cluster"] != F.col("cluster"),
    )
    factor_cols = [f"{dim}_factor" for dim in dims]
    return moments.select(
        *keys, "cluster", "size", *factor_cols, "own", other_clusters.alias("others")
    )
