"""Cluster country profiles into low, mid and high emission tiers, and evaluate tier stability."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.labels import tier_label
from carbon_strata.functions.periods import decade_of
from carbon_strata.operators.centres import (
    TierModel,
    assign_by_group,
    cluster_centres,
    run_lloyd_iterations,
)
from carbon_strata.operators.cleaning import (
    filter_year_range,
    drop_null_keys,
    nan_to_null,
    positive_country_years,
)
from carbon_strata.operators.features import (
    FEATURES,
    Scale,
    fit_scale,
    fit_scales_by_group,
)
from carbon_strata.operators.kmeans import (
    DEFAULT_KMEANS,
    KMeansSettings,
    fit_tiers,
    fit_tiers_by_group,
    fit_variants,
)
from carbon_strata.operators.profiles import (
    MEASURE_MEANS,
    ProfileRules,
    filter_complete_profiles,
    country_profiles,
)
from carbon_strata.operators.silhouette import compute_fitted_silhouettes
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.session import materialize, run_concurrently, create_local_df


def kmeans_cluster(
    profiles: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Add ``cluster`` (0 = lowest emissions) and the scaled ``distance`` to its centre to complete profiles.

    Returns no rows if there are fewer than k profiles or all profiles have identical features.
    """
    points = materialize(profiles)
    return (
        fit_tiers(points, fit_scale(points, features), settings)
        .at_least(2)
        .assign(points)
    )


def country_tiers(
    profiles: DataFrame, settings: KMeansSettings = DEFAULT_KMEANS
) -> DataFrame:
    """Return each complete profile's features, tier and label, with the overall silhouette score."""
    points = materialize(profiles.select(*COUNTRY_KEY, *FEATURES))
    model = fit_tiers(points, fit_scale(points), settings).at_least(2)
    tiers = model.assign(points).drop("distance")
    score = compute_fitted_silhouettes(
        tiers.withColumn("fit", F.lit(0)), "fit", {0: model.scale}
    ).get(0)
    return tiers.withColumns(
        {
            "label": tier_label(F.col("cluster")),
            "silhouette": F.lit(score).cast("double"),
        }
    )


def flag_borderline_countries(
    profiles: DataFrame,
    min_ratio: float = 0.8,
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Compute each complete profile's scaled distance to its own tier's mean and to the nearest other tier's.

    A profile is ``borderline`` if the first distance is at least ``min_ratio`` times the second.
    """
    points = materialize(profiles.select(*COUNTRY_KEY, *FEATURES))
    model = fit_tiers(points, fit_scale(points), settings).at_least(2)
    tiers = model.assign(points)
    means = cluster_centres(tiers, FEATURES)
    own_models = {mean.cluster: replace(model, centres=(mean,)) for mean in means}
    other_models = {
        mean.cluster: replace(model, centres=tuple(c for c in means if c is not mean))
        for mean in means
    }
    assigned = assign_by_group(tiers, "cluster", own_models).withColumnsRenamed(
        {"cluster": "tier", "distance": "to_own"}
    )
    with_second_cluster = assign_by_group(assigned, "tier", other_models)
    distances = with_second_cluster.toDF(
        *points.columns, "cluster", "distance", "second_cluster", "second_distance"
    )
    return distances.withColumn(
        "borderline", F.col("distance") >= min_ratio * F.col("second_distance")
    )


def compare_tiers_with_gdp(
    profiles: DataFrame, settings: KMeansSettings = DEFAULT_KMEANS
) -> DataFrame:
    """Cluster complete profiles with and without GDP as a fourth feature, and flag those that change tier."""
    points = materialize(profiles.select(*COUNTRY_KEY, *MEASURE_MEANS))
    scale = fit_scale(points, MEASURE_MEANS)
    tasks = [
        partial(fit_tiers, points, variant, settings)
        for variant in (scale, scale.only(FEATURES))
    ]
    with_gdp, without_gdp = (
        model.nearest()["cluster"]
        for model in run_concurrently(points.sparkSession, tasks)
    )
    comparison = points.withColumns(
        {"cluster_with_gdp": with_gdp, "cluster_without_gdp": without_gdp}
    )
    tier_changed = F.col("cluster_with_gdp") != F.col("cluster_without_gdp")
    return comparison.withColumn("moved", tier_changed).where(
        F.lit(scale.points >= settings.k)
    )


def choose_cluster_count(
    profiles: DataFrame,
    k_values: Iterable[int] = range(2, 9),
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Return the scaled centres and silhouette score for each feasible k; ``chosen`` marks the best k."""
    points = materialize(profiles.select(*COUNTRY_KEY, *FEATURES))
    scale = fit_scale(points)
    candidates = fit_variants(
        points, scale, {k: replace(settings, k=k) for k in k_values}
    )
    models = {k: model for k, model in candidates.items() if len(model.centres) == k}
    points_by_k = points.select(
        *FEATURES, F.explode(F.lit(list(models)).cast("array<int>")).alias("k")
    )
    assignments = materialize(assign_by_group(points_by_k, "k", models))
    scores = compute_fitted_silhouettes(assignments, "k", dict.fromkeys(models, scale))
    best_k = min(scores, key=lambda k: (-scores[k], k), default=None)

    centre_columns = [name.replace("avg_", "centre_") for name in FEATURES]
    centres = [
        {
            "k": k,
            "cluster": cluster,
            **{
                name: value * factor
                for name, value, factor in zip(
                    centre_columns, centre.position, scale.factors
                )
            },
            "members": centre.weight,
            "countries": scale.points,
            "silhouette": scores[k],
            "chosen": k == best_k,
        }
        for k, model in models.items()
        for cluster, centre in enumerate(
            sorted(model.centres, key=lambda c: (c.position[0], c.cluster))
        )
    ]
    centre_fields = ", ".join(f"{name} double" for name in centre_columns)
    schema = f"k int, cluster int, {centre_fields}, members bigint, countries bigint, silhouette double, chosen boolean"
    return create_local_df(points.sparkSession, centres, schema)


def tier_seed_stability(
    profiles: DataFrame,
    seeds: Iterable[int] = range(42, 47),
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Return each complete profile's tier per seed; ``agreement`` counts the seeds that assign that tier."""
    points = materialize(profiles.select(*COUNTRY_KEY, *FEATURES))
    models = fit_variants(
        points,
        fit_scale(points),
        {seed: replace(settings, seed=seed) for seed in seeds},
    )
    assignments = [
        F.struct(
            F.lit(seed).alias("seed"),
            model.at_least(2).nearest()["cluster"].alias("cluster"),
        )
        for seed, model in models.items()
    ]
    per_seed = points.withColumn("fits", F.array(*assignments)).select(
        "*", F.inline("fits")
    )
    agreement = F.size(F.filter("fits", lambda fit: fit["cluster"] == F.col("cluster")))
    return per_seed.where(F.col("cluster").isNotNull()).select(
        "seed", *COUNTRY_KEY, "avg_co2", "cluster", agreement.alias("agreement")
    )


def tiers_by_decade(
    panel: DataFrame, first_year: int = 1950, settings: KMeansSettings = DEFAULT_KMEANS
) -> DataFrame:
    """Fit tiers independently for each decade, and add each country's tier from the previous decade."""
    rules = ProfileRules(required_means=FEATURES)
    cleaned = nan_to_null(drop_null_keys(filter_year_range(panel, first_year, None)))
    profiles = country_profiles(
        cleaned.withColumn("decade", decade_of(F.col("year"))), ["decade"], rules
    )
    points = materialize(
        filter_complete_profiles(profiles, rules).select(
            "decade", *COUNTRY_KEY, *FEATURES
        )
    )
    models = fit_tiers_by_group(
        points, "decade", fit_scales_by_group(points, "decade"), settings
    )
    tiers = assign_by_group(
        points,
        "decade",
        {decade: model.at_least(2) for decade, model in models.items()},
    )

    window = Window.partitionBy(*COUNTRY_KEY).orderBy("decade")
    is_consecutive = F.lag("decade").over(window) == F.col("decade") - 10
    return tiers.drop("distance").withColumn(
        "previous_cluster", F.when(is_consecutive, F.lag("cluster").over(window))
    )


def warm_start_tiers(
    profiles: DataFrame, history: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """Refit deterministically from the centres of the stored history, preserving its cluster IDs."""
    points = materialize(profiles.select(*COUNTRY_KEY, *FEATURES))
    initial_model = TierModel(
        fit_scale(points),
        cluster_centres(history.dropna(subset=list(FEATURES)), FEATURES),
    )
    assignment_model, final_model = run_lloyd_iterations(
        initial_model, points, max_iterations
    )
    models_by_cluster = {
        centre.cluster: replace(final_model, centres=(centre,))
        for centre in final_model.centres
    }
    tiers = assign_by_group(
        assignment_model.assign(points), "cluster", models_by_cluster
    )
    return tiers.select(
        *COUNTRY_KEY,
        initial_model.nearest()["cluster"].alias("first_cluster"),
        "cluster",
        "distance",
    )


def trajectory_clusters(
    panel: DataFrame,
    decades: Sequence[int] = (1990, 2000, 2010, 2020),
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Cluster countries by per-capita CO2 per decade, normalised by their own mean; cluster 0 declines most."""
    yearly = positive_country_years(
        filter_year_range(panel, min(decades), max(decades) + 9), ["co2_per_capita"]
    )
    features = tuple(f"shape_{decade}" for decade in decades)
    decade_means = yearly.groupBy(*COUNTRY_KEY).agg(
        *[
            F.avg(
                F.when(decade_of(F.col("year")) == decade, F.col("co2_per_capita"))
            ).alias(name)
            for decade, name in zip(decades, features)
        ]
    )
    country_mean = sum(map(F.col, features)) / len(features)
    points = materialize(
        decade_means.dropna().withColumns(
            {name: F.col(name) / country_mean for name in features}
        )
    )
    identity_scale = Scale(features, (1.0,) * len(features), points.count())
    model = fit_tiers(
        points,
        identity_scale,
        replace(settings, order_by=f"{features[-1]} - {features[0]}"),
    )
    return model.at_least(settings.k).assign(points).drop("distance")
