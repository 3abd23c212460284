"""Country transitions between clusters across the stored history. Cluster labels are used as stored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbon_strata.functions.periods import batch_of
from carbon_strata.operators.groups import latest_per_key
from carbon_strata.schemas import COUNTRY_KEY, WRITE_KEY


def cluster_streaks(history: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Return each country's maximal same-cluster runs of writes, with ``length`` and previous cluster (``before``).

    Rows within a write are deduplicated by keeping the highest id. A country may appear in nearly every
    write, so to avoid skew, runs are first computed within short time slices. Only the first and last
    run of each slice are then shuffled to a single task to be merged across slices.
    """
    observations = history.groupBy(*COUNTRY_KEY, *WRITE_KEY).agg(
        F.max_by("cluster", "id").alias("cluster")
    )
    sliced = observations.withColumn(
        "slice", batch_of(F.col("processing_time"), slice_seconds)
    )

    slice_window = Window.partitionBy(*COUNTRY_KEY, "slice").orderBy(
        "processing_time", "batch_id"
    )
    is_run_start = ~F.col("cluster").eqNullSafe(F.col("before"))
    with_boundaries = sliced.withColumns(
        {
            "before": F.lag("cluster").over(slice_window),
            "ends_slice": F.lead("cluster").over(slice_window).isNull(),
        }
    )
    run_aggs = [
        F.sum("length").alias("length"),
        F.max(F.when(is_run_start, F.col("before"))).alias("before"),
    ]
    runs = (
        with_boundaries.withColumns(
            {"run": F.count_if(is_run_start).over(slice_window), "length": F.lit(1)}
        )
        .groupBy(*COUNTRY_KEY, "slice", "run", "cluster")
        .agg(*run_aggs, F.bool_or("ends_slice").alias("ends_slice"))
    )

    # Interior runs are complete and stay partitioned by slice; boundary runs share a null key so they can be merged.
    keyed_runs = runs.withColumn(
        "lane", F.when((F.col("run") > 1) & ~F.col("ends_slice"), F.col("slice"))
    )
    merge_window = Window.partitionBy(*COUNTRY_KEY, "lane").orderBy("slice", "run")
    with_previous = keyed_runs.withColumn(
        "before", F.coalesce("before", F.lag("cluster").over(merge_window))
    )
    return (
        with_previous.withColumn("streak", F.count_if(is_run_start).over(merge_window))
        .groupBy(*COUNTRY_KEY, "lane", "streak", "cluster")
        .agg(*run_aggs)
        .drop("lane", "streak")
    )


def tier_transitions(history: DataFrame) -> DataFrame:
    """Count transitions and distinct countries for each pair of clusters, including self-transitions."""

    def to_transition(source: str, count: Column) -> Column:
        return F.struct(
            F.col(source).alias("from_cluster"),
            F.col("cluster").alias("to_cluster"),
            count.alias("steps"),
        )

    entry = to_transition("before", F.lit(1).cast("long"))
    self_loops = to_transition("cluster", F.col("length") - 1)
    transitions = cluster_streaks(history).select(
        *COUNTRY_KEY, F.inline(F.array(entry, self_loops))
    )
    valid_transitions = transitions.where(
        F.col("from_cluster").isNotNull() & (F.col("steps") > 0)
    )
    counts = valid_transitions.groupBy("from_cluster", "to_cluster").agg(
        F.sum("steps").alias("step_count"),
        F.count_distinct(*COUNTRY_KEY).alias("countries"),
    )
    total_outgoing = F.sum("step_count").over(Window.partitionBy("from_cluster"))
    return counts.withColumn("share", F.col("step_count") / total_outgoing)


def tier_stability(history: DataFrame) -> DataFrame:
    """Return each country's most frequent cluster (lowest on ties), number of changes and longest streak."""
    cluster_stats = (
        cluster_streaks(history)
        .groupBy(*COUNTRY_KEY, "cluster")
        .agg(
            F.sum("length").alias("seen"),
            F.count("*").alias("streaks"),
            F.max("length").alias("longest"),
        )
    )
    return cluster_stats.groupBy(*COUNTRY_KEY).agg(
        F.sum("seen").alias("observations"),
        F.min(F.struct(-F.col("seen"), "cluster"))["cluster"].alias("usual_cluster"),
        (F.max("seen") / F.sum("seen")).alias("usual_share"),
        (F.sum("streaks") - 1).alias("changes"),
        F.max("longest").alias("longest_streak"),
    )


def daily_tier_snapshot(history: DataFrame) -> DataFrame:
    """Return each cluster's end-of-day size and mean CO2, carrying each country's latest record forward.

    To avoid generating a row per country per day, each state emits a positive delta when it starts and
    a negative one when it is replaced. Running totals of the deltas, exact for decimals, fill the days in between.
    """
    dated = history.select(
        *COUNTRY_KEY,
        F.col("processing_time").cast("date").alias("day"),
        "processing_time",
        "id",
        "cluster",
        "avg_co2",
    )
    states = latest_per_key(dated, [*COUNTRY_KEY, "day"], ["processing_time", "id"])
    states = states.withColumn(
        "replaced_on",
        F.lead("day").over(Window.partitionBy(*COUNTRY_KEY).orderBy("day")),
    )
    events = F.array(
        F.struct("day", F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("day"), F.lit(-1).alias("sign")),
    )
    deltas = states.select("cluster", "avg_co2", F.inline(events)).dropna(
        subset=["day"]
    )
    daily_deltas = deltas.groupBy("cluster", "day").agg(
        F.sum("sign").alias("countries"),
        F.sum(F.when(F.col("avg_co2").isNotNull(), F.col("sign"))).alias("known"),
        F.sum(F.col("avg_co2") * F.col("sign")).alias("co2"),
    )

    cluster_window = Window.partitionBy("cluster").orderBy("day")
    running_totals = daily_deltas.select(
        "cluster",
        "day",
        F.date_sub(F.lead("day").over(cluster_window), 1).alias("until"),
        *[
            F.sum(name).over(cluster_window).alias(name)
            for name in ("countries", "known", "co2")
        ],
    )
    date_range = F.sequence(
        "day", F.coalesce("until", dated.agg(F.max("day")).scalar())
    )
    return (
        running_totals.where(F.col("countries") > 0)
        .withColumn("days", date_range)
        .select(
            F.explode("days").alias("run_date"),
            "cluster",
            "countries",
            F.try_divide(F.col("co2").cast("double"), "known").alias("avg_co2"),
        )
    )
