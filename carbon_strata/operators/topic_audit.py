"""Audit a topic for missing messages, duplicates, hot keys and bias from batch boundaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.missing import finite_or_null
from carbon_strata.operators.cleaning import (
    filter_year_range,
    drop_null_keys,
    require_keys,
)
from carbon_strata.operators.groups import join_summary
from carbon_strata.operators.messages import (
    country_messages,
    json_decode_rows,
    with_batch_id,
)
from carbon_strata.operators.profiles import DEFAULT_RULES
from carbon_strata.schemas import COUNTRY_KEY, PANEL_KEY
from carbon_strata.session import materialize

# 2**14 registers give a standard error of 0.8% in sketches of at most 16 KiB.
_HLL_LG_CONFIG_K = 14


def topic_delivery_audit(panel: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the topic with the panel: count delivered, missing and extra years and messages per country."""
    expected = drop_null_keys(filter_year_range(panel)).select(
        *PANEL_KEY, F.lit(True).alias("in_source")
    )
    received = country_messages(messages, measures=[]).select(
        *PANEL_KEY, F.lit(False).alias("in_source")
    )
    in_source = F.col("in_source")
    in_topic = F.col("copies") > 0
    key_counts = (
        expected.union(received)
        .groupBy(*PANEL_KEY)
        .agg(
            F.bool_or(in_source).alias("in_source"),
            F.count_if(~in_source).alias("copies"),
        )
    )
    return key_counts.groupBy(*COUNTRY_KEY).agg(
        F.count_if(in_source & in_topic).alias("delivered_years"),
        F.count_if(~in_topic).alias("missing_years"),
        F.count_if(~in_source).alias("extra_years"),
        F.sum("copies").alias("messages"),
        F.max("copies").alias("most_copies"),
    )


def batch_split_bias(
    messages: DataFrame, min_rows: int = DEFAULT_RULES.min_rows
) -> DataFrame:
    """Compare each country's overall mean CO2 with its minimum and maximum per-batch mean.

    Messages count as wasted if their batch has fewer than the ``min_rows`` needed to profile their country.
    """
    co2 = finite_or_null(F.col("co2"))
    batch_stats = (
        with_batch_id(country_messages(messages, ["co2"]))
        .groupBy(*COUNTRY_KEY, "batch_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(co2).alias("co2_sum"),
            F.count(co2).alias("co2_count"),
        )
    )
    has_min_rows = F.col("messages") >= min_rows
    batch_mean = F.when(has_min_rows, F.try_divide("co2_sum", "co2_count"))
    return batch_stats.groupBy(*COUNTRY_KEY).agg(
        F.count("*").alias("batches"),
        F.sum(F.when(has_min_rows, 0).otherwise(F.col("messages"))).alias(
            "wasted_messages"
        ),
        F.try_divide(F.sum("co2_sum"), F.sum("co2_count")).alias("whole_avg_co2"),
        F.min(batch_mean).alias("min_avg_co2"),
        F.max(batch_mean).alias("max_avg_co2"),
    )


def approx_distinct_countries(
    messages: DataFrame, batches_per_task: int = 1024
) -> DataFrame:
    """Estimate distinct countries per batch, and cumulative countries and country-years, with HyperLogLog.

    The running union is computed within blocks of batches and then across blocks, so no single task
    needs the sketches for the entire log.
    """
    keys = {"countries": COUNTRY_KEY, "country_years": PANEL_KEY}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), _HLL_LG_CONFIG_K).alias(name)
        for name, key in keys.items()
    ]
    records = with_batch_id(country_messages(messages, measures=[]))
    block = F.floor(F.col("batch_id") / batches_per_task).alias("block")
    batch_sketches = materialize(
        records.groupBy("batch_id").agg(
            block, F.count("*").alias("messages"), *sketches
        )
    )

    def union_prior_blocks(name: str) -> Column:
        prior_blocks = Window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        union = F.when(
            F.count("*").over(prior_blocks) > 0,
            F.hll_union_agg(name).over(prior_blocks),
        )
        return union.alias(f"earlier_{name}")

    block_sketches = batch_sketches.groupBy("block").agg(
        *[F.hll_union_agg(name).alias(name) for name in keys]
    )
    prior_sketches = block_sketches.select("block", *map(union_prior_blocks, keys))

    def estimate_cumulative(name: str) -> Column:
        in_block = F.hll_union_agg(name).over(
            Window.partitionBy("block").orderBy("batch_id")
        )
        return F.hll_sketch_estimate(
            F.hll_union(in_block, F.coalesce(f"earlier_{name}", name))
        ).alias(f"{name}_so_far")

    return join_summary(batch_sketches, prior_sketches, ["block"]).select(
        "batch_id",
        "messages",
        F.hll_sketch_estimate("countries").alias("countries"),
        *map(estimate_cumulative, keys),
    )


def find_frequent_countries(
    messages: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return country names found in at least ``1 / support_denominator`` of messages with a country and year.

    Counts are exact: partial aggregation already reduces a hot key to one row per task, whereas a
    frequent-items sketch would have to be merged on a single node.
    """
    valid_messages = require_keys(json_decode_rows(messages, ["country", "year"]))
    counts = valid_messages.groupBy("country").agg(
        F.count("*").alias("estimated_messages")
    )
    with_total = join_summary(
        counts, counts.agg(F.sum("estimated_messages").alias("total_messages")), []
    )
    return with_total.where(
        F.col("estimated_messages") * support_denominator >= F.col("total_messages")
    )
