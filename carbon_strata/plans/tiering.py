"""Queries that build country profiles from the source table and cluster them into tiers."""

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.jobs.scoring import score_profiles, train_model
from carbon_strata.operators import features, profiles, tiers
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.session import materialize, new_scratch_path
from carbon_strata.sources import datasets


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_panel(datasets.panel(spark, data_dir))


def _load_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.filter_complete_profiles(_load_profiles(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1900-2022 profile of each country eligible for clustering."""
    return profiles.filter_eligible_countries(_load_profiles(spark, data_dir))


def country_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country qualifies for clustering and, if not, which rule excludes it."""
    return profiles.country_eligibility(_load_profiles(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the three features of the complete profiles to unit standard deviation."""
    features_df = materialize(
        _load_complete_profiles(spark, data_dir).select(
            *COUNTRY_KEY, *features.FEATURES
        )
    )
    scaled_df = features.scale_features(features_df, features.fit_scale(features_df))
    return scaled_df.withColumnsRenamed(
        {name: name.replace("avg_", "scaled_") for name in features.FEATURES}
    )


def country_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign countries to low, mid and high emission tiers, and report the silhouette score."""
    return tiers.country_tiers(_load_complete_profiles(spark, data_dir))


def borderline_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries that are almost as close to another cluster centre as to their own."""
    return tiers.flag_borderline_countries(_load_complete_profiles(spark, data_dir))


def tiers_with_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tier assignments with and without GDP as a fourth feature."""
    return tiers.compare_tiers_with_gdp(_load_complete_profiles(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster centres and silhouette scores for k = 2 to 8 to evaluate the choice of three tiers."""
    return tiers.choose_cluster_count(_load_complete_profiles(spark, data_dir))


def tier_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each country's tier assignment across five random seeds."""
    return tiers.tier_seed_stability(_load_complete_profiles(spark, data_dir))


def tiers_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tiers separately for each decade since 1950 to track how countries move between tiers."""
    return tiers.tiers_by_decade(datasets.panel(spark, data_dir))


def warm_start_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tiers starting from the stored cluster centres, for continuity with the history."""
    return tiers.warm_start_tiers(
        _load_complete_profiles(spark, data_dir),
        datasets.stored_clusters(spark, data_dir),
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a tier model, then score the profiles, including those too incomplete for training."""
    profiles_df = materialize(_load_profiles(spark, data_dir))
    model_path = new_scratch_path(spark, "tier-model")
    train_model(profiles_df, model_path)
    return score_profiles(profiles_df, model_path)


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries by the shape of their per-capita CO2 time series since 1990, regardless of magnitude."""
    return tiers.trajectory_clusters(datasets.panel(spark, data_dir))
