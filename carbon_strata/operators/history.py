"""Reports on country cluster assignments, for a single batch or the full stored history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.labels import tier_label
from carbon_strata.functions.numeric import exact_mean_sort_key, mean_to_two_places
from carbon_strata.operators.features import FEATURES
from carbon_strata.operators.groups import latest_per_key, salted_join, top_per_group
from carbon_strata.operators.profiles import MEASURE_MEANS, PROFILE_COLUMNS
from carbon_strata.schemas import COUNTRY_KEY, WRITE_KEY

# Decimal precision of each mean in the views. The scale is always 2.
_VIEW_PRECISION = {
    "avg_co2": 14,
    "avg_co2_per_capita": 14,
    "avg_gdp": 19,
    "avg_population": 19,
}


def _unrounded_mean(name: str) -> Column:
    return F.try_divide(F.sum(name).cast("double"), F.count(name))


def current_tiers(history: DataFrame) -> DataFrame:
    """Return the latest row per country by processing time, since batch IDs are reused after a restart."""
    return latest_per_key(history, COUNTRY_KEY, ["processing_time", "id"])


def last_write_times(history: DataFrame) -> DataFrame:
    """Return the latest ``processing_time`` for each batch ID."""
    return history.groupBy("batch_id").agg(
        F.max("processing_time").alias("processing_time")
    )


def cluster_stats(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the country count and the unweighted means of the country averages per group and cluster."""
    return df.groupBy(*group_cols, "cluster").agg(
        F.count("*").alias("num_countries"),
        *[
            _unrounded_mean(name).alias(f"{name}_cluster")
            for name in ("avg_co2", "avg_co2_per_capita", "avg_gdp")
        ],
    )


def cluster_overview(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's label, row count and mean CO2, sorted by group and cluster."""
    summary = df.groupBy(*group_cols, "cluster").agg(
        tier_label(F.col("cluster")).alias("label"),
        F.count("*").alias("countries"),
        _unrounded_mean("avg_co2").alias("avg_co2"),
    )
    return summary.orderBy(*group_cols, "cluster")


def cluster_digest(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top emitters per batch and cluster, with the cluster's label, size and unscaled centroid."""
    cluster_keys = ["batch_id", "cluster"]
    centroid_cols = [
        _unrounded_mean(name).alias(name.replace("avg_", "centre_"))
        for name in FEATURES
    ]
    clusters = df.groupBy(*cluster_keys).agg(
        tier_label(F.col("cluster")).alias("label"),
        F.count("*").alias("countries"),
        F.sum(F.count("*"))
        .over(Window.partitionBy("batch_id"))
        .alias("batch_countries"),
        *centroid_cols,
    )
    top_df = top_per_group(
        df, cluster_keys, [F.desc_nulls_last("avg_co2"), *COUNTRY_KEY], count
    )
    top_emitters = top_df.select(
        *cluster_keys, "place", *COUNTRY_KEY, "avg_co2", "avg_co2_per_capita", "avg_gdp"
    )
    return clusters.join(top_emitters, cluster_keys)


def cluster_totals(history: DataFrame) -> DataFrame:
    """Compute the exact per-cluster sums and counts used by :func:`cluster_analysis`."""
    sums = [
        F.sum(F.col(name).cast("decimal(28,4)")).alias(f"{name}_sum")
        for name in _VIEW_PRECISION
    ]
    counts = [F.count(name).alias(f"{name}_count") for name in _VIEW_PRECISION]
    return history.groupBy("cluster").agg(
        F.count("*").alias("country_count"), *sums, *counts
    )


def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two partial :func:`cluster_totals` results."""
    return (
        left.union(right)
        .groupBy("cluster")
        .agg(*[F.sum(name).alias(name) for name in left.columns[1:]])
    )


def analysis_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`cluster_analysis` report from precomputed :func:`cluster_totals`."""
    means = [
        mean_to_two_places(
            F.col(f"{name}_sum"), F.col(f"{name}_count"), precision
        ).alias(name)
        for name, precision in _VIEW_PRECISION.items()
    ]
    return totals.select("cluster", "country_count", *means).orderBy("cluster")


def cluster_analysis(history: DataFrame) -> DataFrame:
    """Compute each cluster's row count and means over the full history, rounded to two decimal places."""
    return analysis_from_totals(cluster_totals(history))


def top_emitters_per_cluster(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each cluster's top history rows by CO2, unmodified except for an added ``place`` rank."""
    return top_per_group(
        history,
        ["cluster"],
        [F.desc_nulls_last("avg_co2"), "country", "batch_id", "id"],
        count,
    )


def top_emitters_by_cluster(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each cluster's top history rows by CO2, rounded to two decimals. A country may appear more than once."""

    def cast_to_decimal(name: str) -> Column:
        return F.col(name).cast(f"decimal({_VIEW_PRECISION[name]},2)")

    return (
        top_emitters_per_cluster(history, count)
        .select(
            "cluster",
            "place",
            "country",
            cast_to_decimal("avg_co2").alias("avg_co2"),
            cast_to_decimal("avg_co2_per_capita").alias("co2_per_capita"),
            cast_to_decimal("avg_gdp").alias("gdp"),
        )
        .orderBy("cluster", "place")
    )


def register_views(history: DataFrame) -> None:
    """Register the two dashboard reports as temporary views."""
    cluster_analysis(history).createOrReplaceTempView("cluster_analysis")
    top_emitters_by_cluster(history).createOrReplaceTempView("top_emitters_by_cluster")


def top_countries_per_cluster(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the top emitters per write and cluster."""
    top_df = top_per_group(
        history,
        [*WRITE_KEY, "cluster"],
        [F.desc_nulls_last("avg_co2"), "country", "id"],
        count,
    )
    return top_df.select(
        *WRITE_KEY,
        "cluster",
        "place",
        "country",
        "avg_co2",
        "avg_co2_per_capita",
        "avg_gdp",
    )


def relabel_clusters(history: DataFrame) -> DataFrame:
    """Renumber each write's clusters from 0 by ascending mean CO2, and add tier labels.

    The original ID is kept as ``old_cluster``. Ties are broken by minimum country name, then by original ID.
    """
    df = history.withColumnRenamed("cluster", "old_cluster")
    cluster_keys = [*WRITE_KEY, "old_cluster"]
    cluster_means = df.groupBy(*cluster_keys).agg(
        exact_mean_sort_key("avg_co2").alias("level"),
        F.min("country").alias("first_name"),
    )
    rank_window = Window.partitionBy(*WRITE_KEY).orderBy(
        F.asc_nulls_last("level"), "first_name", "old_cluster"
    )
    id_mapping = cluster_means.select(
        *cluster_keys, (F.row_number().over(rank_window) - 1).alias("cluster")
    )
    return salted_join(df, id_mapping, cluster_keys, spread_by=["id"]).withColumn(
        "label", tier_label(F.col("cluster"))
    )


def merge_partial_profiles(history: DataFrame) -> DataFrame:
    """Merge each country's distinct partial profiles into one, weighting the means by ``data_points``."""
    partial_profiles = (
        history.where(F.col("data_points") > 0).select(*PROFILE_COLUMNS).distinct()
    )

    def weighted_mean(name: str) -> Column:
        weight = F.when(F.col(name).isNotNull(), F.col("data_points"))
        return (F.sum(F.col(name) * weight).cast("double") / F.sum(weight)).alias(name)

    return partial_profiles.groupBy(*COUNTRY_KEY).agg(
        F.count("*").alias("pieces"),
        F.sum("data_points").alias("data_points"),
        *map(weighted_mean, MEASURE_MEANS),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
