"""Cumulative aggregates over the entire stream, independent of batch timing."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from carbon_strata.functions.missing import finite_or_null
from carbon_strata.jobs.analysis import DEFAULT_ANALYSIS, AnalysisSettings
from carbon_strata.operators.features import FEATURES
from carbon_strata.operators.messages import country_messages
from carbon_strata.operators.profiles import (
    DEFAULT_RULES,
    PROFILE_MEANS,
    ProfileRules,
    filter_complete_profiles,
    country_profiles,
    filter_eligible_countries,
)
from carbon_strata.operators.tiers import kmeans_cluster
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.sources.tables import KeyedTable
from carbon_strata.streaming.ingest import current_messages
from carbon_strata.streaming.sinks import (
    StreamJob,
    replace_table,
    start,
    upsert_into_table,
)

COUNTRY_BUCKETS = 1024


def start_cumulative_profiles(
    messages: DataFrame,
    folder: str,
    interval: str | None = None,
    rules: ProfileRules = DEFAULT_RULES,
) -> StreamJob:
    """Upsert the profile of each eligible country. A country never loses eligibility, so no deletes are needed."""
    profiles_df = country_profiles(country_messages(messages), rules=rules)
    return upsert_into_table(
        filter_eligible_countries(profiles_df, rules), COUNTRY_KEY, folder, interval
    )


def start_cumulative_clustering(
    messages: DataFrame,
    folder: str,
    interval: str | None = None,
    settings: AnalysisSettings = DEFAULT_ANALYSIS,
) -> StreamJob:
    """After each trigger, refit k-means on the cumulative profiles and overwrite the tier table."""
    profiles_df = country_profiles(country_messages(messages), rules=settings.rules)
    feature_cols = [
        name for name in PROFILE_MEANS if name in (*FEATURES, *settings.features)
    ]
    features_df = filter_complete_profiles(profiles_df, settings.rules).select(
        *COUNTRY_KEY, *feature_cols, "data_points"
    )

    def refit(df: DataFrame) -> DataFrame:
        return kmeans_cluster(df, settings.features, settings.kmeans)

    schema = StructType([*features_df.schema, StructField("cluster", IntegerType())])
    return replace_table(features_df, folder, interval, refit, schema)


def start_yearly_totals(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain yearly CO2 totals and coverage from the latest message for each country and year.

    Countries are hashed into buckets. Each trigger upserts the changed country-years, recomputes only the
    affected buckets and years, and upserts those yearly totals. Subtracting superseded values instead would
    accumulate floating-point error over the lifetime of the job.
    """
    spark = messages.sparkSession
    group_cols = ["bucket", "year"]
    bucket = F.pmod(F.hash(*COUNTRY_KEY), F.lit(COUNTRY_BUCKETS)).alias("bucket")
    measure_cols = [finite_or_null(F.col(name)).alias(name) for name in ("co2", "gdp")]
    updates_df = current_messages(messages, ("gdp", "co2")).select(
        bucket, "year", *COUNTRY_KEY, *measure_cols
    )

    def aggregate_by_bucket_year(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("countries"),
            F.count("co2").alias("known_co2"),
            F.count("gdp").alias("known_gdp"),
            F.sum("co2").alias("total_co2"),
        )

    def aggregate_by_year(subtotals_df: DataFrame) -> DataFrame:
        return subtotals_df.groupBy("year").agg(
            *[
                F.sum(name).alias(name)
                for name in subtotals_df.drop(*group_cols).columns
            ]
        )

    country_year_table = KeyedTable(
        spark, f"{folder}/country_years", updates_df.schema, [*group_cols, *COUNTRY_KEY]
    )
    bucket_table = KeyedTable(
        spark,
        f"{folder}/buckets",
        aggregate_by_bucket_year(updates_df).schema,
        group_cols[::-1],
    )
    yearly_table = KeyedTable(
        spark,
        f"{folder}/table",
        aggregate_by_year(aggregate_by_bucket_year(updates_df)).schema,
        ["year"],
    )

    def on_trigger(micro_batch_df: DataFrame, _: int) -> None:
        observation = Observation()
        country_year_table.upsert(
            micro_batch_df.observe(
                observation, *[F.collect_set(name).alias(name) for name in group_cols]
            )
        )
        bucket_filter, year_filter = (
            F.col(name).isin(list(observation.get[name])) for name in group_cols
        )
        bucket_table.upsert(
            aggregate_by_bucket_year(
                country_year_table.read(bucket_filter & year_filter)
            )
        )
        yearly_table.upsert(aggregate_by_year(bucket_table.read(year_filter)))

    writer = updates_df.writeStream.outputMode("update").foreachBatch(on_trigger)
    return StreamJob(
        start(spark, writer, f"{folder}/checkpoint", interval), yearly_table.read
    )
