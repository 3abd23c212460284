"""Train and save a tier model, and score countries with it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbon_strata.operators.features import fit_scale
from carbon_strata.operators.kmeans import DEFAULT_KMEANS, KMeansSettings, fit_tiers
from carbon_strata.operators.profiles import (
    DEFAULT_RULES,
    ProfileRules,
    filter_complete_profiles,
)
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.sources.models import load_model, save_model


def train_model(
    profiles: DataFrame,
    model_path: str,
    settings: KMeansSettings = DEFAULT_KMEANS,
    rules: ProfileRules = DEFAULT_RULES,
) -> None:
    """Fit a tier model on the complete profiles and save it. ``profiles`` should already be materialized.

    With fewer than k distinct points, the saved model has no centroids and assigns no tiers.
    """
    training_df = filter_complete_profiles(profiles, rules)
    model = fit_tiers(training_df, fit_scale(training_df), settings).at_least(
        settings.k
    )
    save_model(profiles.sparkSession, model, model_path)


def score_profiles(
    profiles: DataFrame, model_path: str, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Assign a tier to every profile that has the saved model's features; ``trained`` flags complete profiles."""
    model = load_model(profiles.sparkSession, model_path)
    features = model.scale.features
    scorable_df = filter_complete_profiles(
        profiles, replace(rules, required_means=features)
    )
    is_complete = F.coalesce(rules.is_complete(), F.lit(False))
    return model.assign(
        scorable_df.select(*COUNTRY_KEY, *features, is_complete.alias("trained"))
    )
