"""Tests for the K-means queries against NumPy reference implementations and clustering invariants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler

from carbon_strata.operators import kmeans, tiers
from carbon_strata.operators.centres import (
    Centre,
    TierModel,
    assign_by_group,
    run_lloyd_iterations,
)
from carbon_strata.operators.features import Scale, fit_scale
from carbon_strata.operators.kmeans import KMeansSettings, fit_tiers
from carbon_strata.operators.profiles import filter_complete_profiles, profile_panel
from carbon_strata.plans import steps, tiering
from carbon_strata.plans.shared_sql import (
    COUNTRY_YEARS,
    PANEL,
    PANEL_PROFILES,
    build_profile_ctes,
)
from carbon_strata.session import create_local_df
from carbon_strata.sources import datasets
from carbon_strata.sources.models import load_model, save_model
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    assert_tiers_converged,
    cluster_means,
    pairwise_distances,
    scaled,
)
from tests.builders import (
    SAMPLE_PANEL_ROWS,
    SAMPLE_PANEL_TIERS,
    panel,
    make_country_series,
)
from tests.compare import assert_rows, fetch_sql_rows

KEY_COLUMNS = ["country", "iso_code"]
HAS_FEATURES = (
    "isfinite(avg_co2) AND isfinite(avg_co2_per_capita) AND isfinite(avg_population)"
)


@pytest.fixture(scope="module")
def complete(data_dir) -> pd.DataFrame:
    """Return the expected complete profiles, computed without Spark."""
    columns = [*KEY_COLUMNS, *FEATURES, "avg_gdp"]
    rows = fetch_sql_rows(
        data_dir, f"WITH {PANEL_PROFILES} SELECT {', '.join(columns)} FROM complete"
    )
    return pd.DataFrame(rows, columns=columns)


def create_profiles_from_co2(spark, co2_values):
    rows = [
        record
        for i, co2 in enumerate(co2_values)
        for record in make_country_series(f"C{i:03d}", co2=float(co2))
    ]
    return filter_complete_profiles(profile_panel(panel(spark, rows)))


def create_profiles_from_points(spark, points):
    rows = [
        {"country": str(i), "iso_code": "", **dict(zip(FEATURES, point))}
        for i, point in enumerate(points)
    ]
    return create_local_df(
        spark,
        rows,
        "country string, iso_code string, " + " double, ".join(FEATURES) + " double",
    )


def test_sample_panel_clusters_into_expected_tiers(spark):
    rows = tiers.country_tiers(
        filter_complete_profiles(profile_panel(panel(spark, SAMPLE_PANEL_ROWS)))
    ).collect()
    assert sorted((row.country, row.cluster) for row in rows) == sorted(
        SAMPLE_PANEL_TIERS
    )
    assert {(row.cluster, row.label) for row in rows} == {
        (0, "Low"),
        (1, "Mid"),
        (2, "High"),
    }
    assert rows[0].silhouette == pytest.approx(0.995929, abs=1e-6)


def test_country_tiers_converge_and_metrics_match_reference(spark, data_dir, complete):
    result_pdf = tiering.country_tiers(spark, data_dir).toPandas()
    assert_rows(
        result_pdf[KEY_COLUMNS + FEATURES].values.tolist(),
        complete[KEY_COLUMNS + FEATURES].values.tolist(),
    )
    assert_tiers_converged(scaled(result_pdf), result_pdf.cluster, result_pdf.avg_co2)
    np.testing.assert_allclose(
        result_pdf.silhouette,
        brute_force.silhouette(scaled(result_pdf), result_pdf.cluster.to_numpy()),
    )

    tier_groups = result_pdf.merge(complete[[*KEY_COLUMNS, "avg_gdp"]]).groupby(
        "cluster"
    )
    expected = [
        (int(cluster), len(group), *group[[*FEATURES[:2], "avg_gdp"]].mean())
        for cluster, group in tier_groups
    ]
    assert_rows(steps.cluster_stats(spark, data_dir), expected)
    assert_rows(
        steps.label_clusters(spark, data_dir).drop("label"),
        [stats[:3] for stats in expected],
    )


def test_scaling_and_silhouette_match_mllib(spark, sample_dir):
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        tiering.country_tiers(spark, sample_dir)
    )
    features_df = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    assert features_df.first().silhouette == pytest.approx(
        ClusteringEvaluator(predictionCol="cluster").evaluate(features_df)
    )


def test_kmeans_converges_with_extreme_outlier(spark):
    points = np.vstack([np.random.default_rng(2).random((400, 3)), [1e7] * 3])
    result_pdf = tiers.kmeans_cluster(
        create_profiles_from_points(spark, points)
    ).toPandas()
    assert_tiers_converged(scaled(result_pdf), result_pdf.cluster, result_pdf.avg_co2)


def test_kmeans_is_independent_of_partitioning(spark):
    profiles_df = create_profiles_from_points(
        spark, np.random.default_rng(1).random((2500, 3))
    )
    single_partition_df, multi_partition_df = (
        tiers.kmeans_cluster(profiles_df.repartition(num_partitions)).select(
            "country", "cluster"
        )
        for num_partitions in (1, 7)
    )
    assert_rows(single_partition_df, multi_partition_df.collect())


@pytest.mark.parametrize(
    ("co2", "clusters"),
    [
        ([1, 9], []),
        ([2, 2, 2, 2], []),
        ([1, 1, 9], [0, 0, 1]),
        ([9, -3, 1], [2, 0, 1]),
        ([1] * 50 + [1.001, 1e6], [0] * 50 + [1, 2]),
    ],
)
def test_tier_count_is_limited_by_distinct_points(spark, co2, clusters):
    result_df = tiers.kmeans_cluster(create_profiles_from_co2(spark, co2)).orderBy(
        "country"
    )
    assert [row.cluster for row in result_df.collect()] == clusters


def test_feature_with_only_floating_point_noise_is_treated_as_constant(spark):
    rows = [
        record
        for i in range(6)
        for record in make_country_series(
            f"C{i}", range(2006 - i, 2011), co2_per_capita=0.1
        )
    ]
    profiles_df = filter_complete_profiles(
        profile_panel(panel(spark, rows).coalesce(1))
    )
    assert profiles_df.select("avg_co2_per_capita").distinct().count() > 1
    assert fit_scale(profiles_df).factors == (0, 0, 0)


def test_empty_clusters_are_reseeded_after_poor_initialisation(spark, monkeypatch):
    initial_centres = (Centre(0, (3.0, 1.0, 1e6)), Centre(1, (1e9, 1.0, 1e6)))
    monkeypatch.setattr(kmeans, "_mllib_centres", lambda *_: initial_centres)
    profiles_df = create_profiles_from_co2(spark, [1, 2, 10, 11, 30])
    model = fit_tiers(profiles_df, fit_scale(profiles_df))
    centres = sorted(
        (centre.cluster, centre.position[0], centre.weight) for centre in model.centres
    )
    assert centres == [(0, 1.5, 2), (1, 10.5, 2), (2, 30, 1)]


def test_fourth_tier_gets_numbered_label(spark):
    result_df = tiers.country_tiers(
        create_profiles_from_co2(spark, [1, 10, 100, 1000]), KMeansSettings(k=4)
    )
    assert [row.label for row in result_df.orderBy("avg_co2").collect()] == [
        "Low",
        "Mid",
        "High",
        "cluster_3",
    ]
    with pytest.raises(ValueError):
        KMeansSettings(k=1)


def test_assignment_breaks_ties_by_first_centre_and_allows_different_k_per_group(spark):
    def make_model(*positions: float) -> TierModel:
        return TierModel(
            Scale(("x",), (1 / 3,), 0),
            tuple(Centre(i, (x,)) for i, x in enumerate(positions)),
        )

    points_df = create_local_df(
        spark, [{"group": group, "x": 0.5} for group in range(4)], "group int, x double"
    )
    assigned_df = assign_by_group(
        points_df,
        "group",
        {0: make_model(0.0, 1.0), 1: make_model(-9.0, 9.0, 0.5), 2: make_model()},
    )
    assert_rows(
        assigned_df.select("group", "cluster", "distance"),
        [(0, 0, 0.5 / 3), (1, 2, 0.0)],
    )
    assert run_lloyd_iterations(make_model(0.0, 1.0), points_df)[1].centres == (
        Centre(0, (0.5,), 4),
        Centre(1, (1.0,), 0),
    )


def test_tiers_converge_with_and_without_gdp(spark, data_dir, complete):
    result_pdf = tiering.tiers_with_gdp(spark, data_dir).toPandas()
    assert_rows(result_pdf[complete.columns].values.tolist(), complete.values.tolist())
    assert_tiers_converged(
        scaled(result_pdf), result_pdf.cluster_without_gdp, result_pdf.avg_co2
    )
    assert_tiers_converged(
        scaled(result_pdf, [*FEATURES, "avg_gdp"]),
        result_pdf.cluster_with_gdp,
        result_pdf.avg_co2,
    )
    assert (
        result_pdf.moved
        == (result_pdf.cluster_with_gdp != result_pdf.cluster_without_gdp)
    ).all()


def test_choose_cluster_count_matches_reference_and_maximises_silhouette(
    spark, data_dir, complete
):
    result_pdf = tiering.choose_cluster_count(spark, data_dir).toPandas()
    points = scaled(complete)
    assert sorted(set(result_pdf.k)) == list(range(2, 9)) and set(
        result_pdf.countries
    ) == {len(complete)}
    for k, fit_pdf in result_pdf.sort_values("cluster").groupby("k"):
        centres = fit_pdf[
            ["centre_co2", "centre_co2_per_capita", "centre_population"]
        ].to_numpy()
        clusters = pairwise_distances(points, centres).argmin(axis=1)
        assert (
            list(fit_pdf.cluster) == list(range(k))
            and fit_pdf.centre_co2.is_monotonic_increasing
        )
        assert list(fit_pdf.members) == list(np.bincount(clusters))
        np.testing.assert_allclose(centres, cluster_means(points, clusters), atol=1e-3)
        np.testing.assert_allclose(
            fit_pdf.silhouette, brute_force.silhouette(points, clusters)
        )
    assert (
        result_pdf.chosen == (result_pdf.silhouette == result_pdf.silhouette.max())
    ).all()


def test_tiers_converge_for_each_seed_and_agreement_counts_matching_seeds(
    spark, data_dir, complete
):
    result_pdf = (
        tiering.tier_seed_stability(spark, data_dir)
        .toPandas()
        .merge(complete.drop(columns="avg_co2"))
    )
    assert dict(result_pdf.seed.value_counts()) == dict.fromkeys(
        range(42, 47), len(complete)
    )
    for _, fit_pdf in result_pdf.groupby("seed"):
        assert_tiers_converged(scaled(fit_pdf), fit_pdf.cluster, fit_pdf.avg_co2)
    assert (
        result_pdf.agreement
        == result_pdf.groupby([*KEY_COLUMNS, "cluster"]).seed.transform("count")
    ).all()


def test_decades_are_clustered_independently_and_include_previous_cluster(
    spark, data_dir
):
    result_df = tiering.tiers_by_decade(spark, data_dir)
    expected_sql = f"""
        WITH {PANEL}, dated AS (
            SELECT *, year // 10 * 10 AS decade FROM panel
            WHERE year >= 1950 AND country IS NOT NULL AND iso_code IS NOT NULL
        ), {build_profile_ctes("dated", "decade")}
        SELECT decade, country, iso_code, {", ".join(FEATURES)} FROM eligible WHERE {HAS_FEATURES}
        QUALIFY count(*) OVER (PARTITION BY decade) >= 3"""
    assert_rows(
        result_df.drop("cluster", "previous_cluster"),
        fetch_sql_rows(data_dir, expected_sql),
    )
    for _, fit_pdf in result_df.toPandas().groupby("decade"):
        assert_tiers_converged(scaled(fit_pdf), fit_pdf.cluster, fit_pdf.avg_co2)
    rows_by_key = {
        (row.decade, row.country, row.iso_code): row for row in result_df.collect()
    }
    for (decade, *country_key), row in rows_by_key.items():
        assert row.previous_cluster == getattr(
            rows_by_key.get((decade - 10, *country_key)), "cluster", None
        )


@pytest.mark.parametrize("max_iterations", [1, 100])
def test_warm_start_matches_reference_lloyd_iterations(
    spark, data_dir, complete, max_iterations
):
    centres_sql = f"""
        SELECT cluster, {", ".join(f"avg({name})" for name in FEATURES)} FROM stored_clusters
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)} GROUP BY cluster ORDER BY cluster"""
    initial_centres = np.array(fetch_sql_rows(data_dir, centres_sql))
    points = scaled(complete)
    cluster_ids = initial_centres[:, 0].astype(int)
    centres = initial_centres[:, 1:] / brute_force.scale_divisors(
        complete[FEATURES].to_numpy()
    )
    assignments = []
    while len(assignments) < max_iterations and (
        len(assignments) < 2 or (assignments[-1] != assignments[-2]).any()
    ):
        assignments.append(pairwise_distances(points, centres).argmin(axis=1))
        centres[np.unique(assignments[-1])] = cluster_means(points, assignments[-1])
    initial_assignment = assignments[0]
    final_assignment = assignments[-1]
    distances = np.linalg.norm(points - centres[final_assignment], axis=1)

    profiles_df = filter_complete_profiles(
        profile_panel(datasets.panel(spark, data_dir))
    )
    result_df = tiers.warm_start_tiers(
        profiles_df, datasets.stored_clusters(spark, data_dir), max_iterations
    )
    assert_rows(
        result_df,
        zip(
            complete.country,
            complete.iso_code,
            cluster_ids[initial_assignment].tolist(),
            cluster_ids[final_assignment].tolist(),
            distances,
        ),
    )


def test_saved_model_scores_unseen_profiles_without_refitting(
    spark, data_dir, complete
):
    result_pdf = tiering.saved_model_scoring(spark, data_dir).toPandas()
    scorable_keys = fetch_sql_rows(
        data_dir,
        f"WITH {PANEL_PROFILES} SELECT country, iso_code FROM eligible WHERE {HAS_FEATURES}",
    )
    assert_rows(result_pdf[KEY_COLUMNS].values.tolist(), scorable_keys)
    assert_rows(
        result_pdf[result_pdf.trained][KEY_COLUMNS].values.tolist(),
        complete[KEY_COLUMNS].values.tolist(),
    )
    assert not result_pdf.trained.all()

    points = result_pdf[FEATURES].to_numpy() / brute_force.scale_divisors(
        complete[FEATURES].to_numpy()
    )
    distances = pairwise_distances(
        points,
        cluster_means(
            points[result_pdf.trained],
            result_pdf.cluster[result_pdf.trained].to_numpy(),
        ),
    )
    assert list(result_pdf.cluster) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-3)


def test_load_model_returns_latest_saved_version(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    model = TierModel(
        Scale(("a", "b"), (0.1, 0.0), 9),
        (Centre(1, (1 / 3, -2e300), 4), Centre(0, (0.0, 5.0), 5)),
    )
    save_model(spark, model.at_least(3), path)
    save_model(spark, model, path)
    assert load_model(spark, path) == model


def test_trajectories_are_normalised_and_clusters_ordered_by_trend(spark, data_dir):
    result_df = tiering.trajectory_clusters(spark, data_dir)
    decades = (1990, 2000, 2010, 2020)
    mean_exprs = ", ".join(
        f"avg(co2_per_capita) FILTER (year // 10 * 10 = {decade})" for decade in decades
    )
    sql = f"WITH {COUNTRY_YEARS} SELECT country, iso_code, [{mean_exprs}] FROM country_years WHERE co2_per_capita > 0"
    complete_rows = [
        row for row in fetch_sql_rows(data_dir, f"{sql} GROUP BY ALL") if all(row[2])
    ]
    assert_rows(
        result_df.drop("cluster"),
        [
            (*key, *np.divide(decade_means, np.mean(decade_means)))
            for *key, decade_means in complete_rows
        ],
    )
    result_pdf = result_df.toPandas()
    shapes = result_pdf[[f"shape_{decade}" for decade in decades]].to_numpy()
    assert_tiers_converged(
        shapes, result_pdf.cluster, result_pdf.shape_2020 - result_pdf.shape_1990
    )


def test_borderline_flag_uses_distances_to_cluster_means(spark, data_dir):
    result_pdf = tiering.borderline_countries(spark, data_dir).toPandas()
    points = scaled(result_pdf)
    row_indices = np.arange(len(result_pdf))
    assert_tiers_converged(points, result_pdf.cluster, result_pdf.avg_co2)
    centres = np.array(
        [points[result_pdf.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance, distances[row_indices, result_pdf.cluster], atol=1e-9
    )
    distances[row_indices, result_pdf.cluster] = np.inf
    np.testing.assert_allclose(result_pdf.second_distance, distances.min(axis=1))
    assert list(result_pdf.second_cluster) == list(distances.argmin(axis=1))
    assert list(result_pdf.borderline) == list(
        result_pdf.distance >= 0.8 * result_pdf.second_distance
    )
