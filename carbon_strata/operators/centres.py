"""Centroid-based clustering model: assign rows to the nearest centre and update centres from their rows."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.functions.numeric import stable_mean
from carbon_strata.operators.features import FEATURES, Scale, fit_scale
from carbon_strata.operators.history import current_tiers
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.session import materialize, create_local_df


@dataclass(frozen=True)
class Centre:
    """A cluster's id, its position in unscaled feature units, and its row count."""

    cluster: int
    position: tuple[float, ...]
    weight: int = 0


@dataclass(frozen=True)
class TierModel:
    """Cluster centres and the feature scaling used to compute distances. Ties go to the centre listed first."""

    scale: Scale
    centres: tuple[Centre, ...]

    def nearest(self, columns: Sequence[str] | None = None) -> Column:
        """Return a struct column with the nearest centre's ``cluster`` and the ``squared`` distance to it.

        If given, ``columns`` overrides the model's feature columns.
        """
        centres = [
            (str(centre.cluster), _literals(centre.position)) for centre in self.centres
        ]
        return _nearest(
            columns or self.scale.features, _literals(self.scale.factors), centres
        )

    def assign(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add each row's ``cluster`` and Euclidean ``distance``. A model without centres returns no rows."""
        return _with_nearest(df.where(F.lit(bool(self.centres))), self.nearest(columns))

    def at_least(self, min_clusters: int) -> "TierModel":
        """Return this model if it has at least ``min_clusters`` centres, otherwise a copy with no centres."""
        return self if len(self.centres) >= min_clusters else replace(self, centres=())


def _literals(values: Sequence[float]) -> list[str]:
    return [f"double('{value}')" for value in values]


def _nearest(
    columns: Sequence[str],
    factors: Sequence[str],
    centres: Sequence[tuple[str, Sequence[str]]],
) -> Column:
    """Build the nearest-centre expression. Cluster ids, coordinates and scale factors are SQL expressions.

    The sums are unrolled because Spark generates code for plain arithmetic but interprets array functions.
    """
    candidates = []
    for index, (cluster, position) in enumerate(centres):
        dims = zip(columns, position, factors, strict=True)
        sq_dist = " + ".join(
            f"power((CAST(`{name}` AS DOUBLE) - {coord}) * {factor}, 2)"
            for name, coord, factor in dims
        )
        candidates.append(
            f"struct({sq_dist} AS squared, {index} AS listed, {cluster} AS cluster)"
        )
    if not candidates:
        return F.lit(None).cast("struct<squared: double, listed: int, cluster: int>")
    return F.expr(
        f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
    )


def _with_nearest(df: DataFrame, nearest: Column) -> DataFrame:
    output_columns = {
        "cluster": F.col("_nearest.cluster"),
        "distance": F.sqrt("_nearest.squared"),
    }
    return (
        df.withColumn("_nearest", nearest).withColumns(output_columns).drop("_nearest")
    )


def assign_by_group(
    df: DataFrame, group_col: str, models: Mapping[int, TierModel]
) -> DataFrame:
    """Assign each row to a cluster using its group's model, in one pass. Groups without centres return no rows.

    The models must use the same features. They are broadcast as a table with one row per model.
    """
    non_empty = {key: model for key, model in models.items() if model.centres}
    features = next((model.scale.features for model in non_empty.values()), ())
    max_k = max((len(model.centres) for model in non_empty.values()), default=0)
    # Pad smaller models by repeating their centres. Duplicates are never selected, since ties go to the first.
    padded = {
        key: [asdict(centre) for centre in islice(cycle(model.centres), max_k)]
        for key, model in non_empty.items()
    }
    records = [
        {"_key": key, "_factors": model.scale.factors, "_centres": padded[key]}
        for key, model in non_empty.items()
    ]
    schema = "_key bigint, _factors array<double>, _centres array<struct<cluster: int, position: array<double>>>"
    joined_df = df.join(
        F.broadcast(create_local_df(df.sparkSession, records, schema)),
        F.col(group_col) == F.col("_key"),
    )

    dims = range(len(features))
    centres = [
        (f"_centres[{i}].cluster", [f"_centres[{i}].position[{dim}]" for dim in dims])
        for i in range(max_k)
    ]
    nearest = _nearest(features, [f"_factors[{dim}]" for dim in dims], centres)
    return _with_nearest(joined_df, nearest).drop("_key", "_factors", "_centres")


def cluster_centres(df: DataFrame, columns: Sequence[str]) -> tuple[Centre, ...]:
    """Return the mean position and row count of each ``cluster``, sorted by cluster id."""
    position = F.array(*[stable_mean(F.col(name).cast("double")) for name in columns])
    cluster_stats = df.groupBy("cluster").agg(position, F.count("*")).collect()
    return tuple(
        Centre(cluster, tuple(mean), count)
        for cluster, mean, count in sorted(cluster_stats)
    )


def current_model(
    history_df: DataFrame, features: Sequence[str] = FEATURES
) -> TierModel:
    """Build a model from each country's latest record, skipping countries whose latest record lacks a feature."""
    selected_df = history_df.select(
        *COUNTRY_KEY, "processing_time", "id", "cluster", *features
    )
    points_df = materialize(current_tiers(selected_df).dropna(subset=list(features)))
    return TierModel(
        fit_scale(points_df, features), cluster_centres(points_df, features)
    )


def run_lloyd_iterations(
    model: TierModel, df: DataFrame, max_iterations: int = 100
) -> tuple[TierModel, TierModel]:
    """Run Lloyd's algorithm from the given initial centres, which MLlib's DataFrame estimator does not support.

    Each iteration is one pass that moves every centre to the mean of its assigned points; empty clusters
    keep their position. Stops when no point changes cluster. Returns the model used for the last
    assignment and the model with the final centres; they differ only if the run did not converge.
    """
    columns = model.scale.features
    position = F.array(*[stable_mean(name) for name in columns]).alias("position")
    agg_exprs = [
        position,
        F.count("*").alias("members"),
        F.bool_or("changed").alias("changed"),
    ]
    prev_model = None
    for _ in range(max_iterations):
        changed = (
            F.col("cluster") != prev_model.nearest()["cluster"]
            if prev_model
            else F.lit(True)
        )
        prev_model = model
        assigned_df = model.assign(df.select(*columns)).withColumn("changed", changed)
        cluster_stats = assigned_df.groupBy("cluster").agg(*agg_exprs).collect()
        updated = {
            row.cluster: Centre(row.cluster, tuple(row.position), row.members)
            for row in cluster_stats
        }
        model = replace(
            model,
            centres=tuple(
                updated.get(c.cluster, replace(c, weight=0)) for c in model.centres
            ),
        )
        if not any(row.changed for row in cluster_stats):
            break
    return prev_model or model, model


def update_centres(
    model: TierModel, df: DataFrame, columns: Sequence[str]
) -> TierModel:
    """Assign all rows as one batch, then update each centre to the weighted mean of itself and its new rows."""
    batch_centres = {
        centre.cluster: centre
        for centre in cluster_centres(model.assign(df, columns), columns)
    }

    def update_centre(centre: Centre) -> Centre:
        new = batch_centres.get(centre.cluster)
        if new is None:
            return centre
        weight = centre.weight + new.weight
        position = [
            (centre.weight * a + new.weight * b) / weight
            for a, b in zip(centre.position, new.position)
        ]
        return Centre(centre.cluster, tuple(position), weight)

    return replace(model, centres=tuple(map(update_centre, model.centres)))
