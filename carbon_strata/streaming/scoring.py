"""Streaming cluster assignment with fixed centres, and incremental updates of the centres."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from carbon_strata.functions.missing import is_finite
from carbon_strata.operators.centres import Centre, TierModel, update_centres
from carbon_strata.operators.messages import country_messages, with_batch_id
from carbon_strata.schemas import build_schema
from carbon_strata.session import create_local_df
from carbon_strata.sources.models import load_model, save_model
from carbon_strata.sources.tables import KeyedTable
from carbon_strata.streaming.buffer import (
    BATCHES_PER_WRITE,
    BatchBuffer,
    chunk_batch_ids,
    start_buffered_stream,
)
from carbon_strata.streaming.sinks import StreamJob, append_to_table


def _get_model_measures(model: TierModel) -> list[str]:
    """Return the message fields that are averaged to produce the model's features."""
    return [name.removeprefix("avg_") for name in model.scale.features]


def _extract_feature_rows(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    features_df = country_messages(messages, measures)
    for name in measures:
        features_df = features_df.where(is_finite(name))
    return features_df


def start_assign_tiers(
    messages: DataFrame, model: TierModel, folder: str, interval: str | None = None
) -> StreamJob:
    """Start a stream that appends the nearest cluster and its distance for country messages with finite features."""
    measures = _get_model_measures(model)
    scored_df = model.assign(_extract_feature_rows(messages, measures), measures)
    return append_to_table(
        scored_df.select("message_id", "country", "year", "cluster", "distance"),
        folder,
        interval,
    )


class CentreTable:
    """A table holding a snapshot of the cluster centres after each batch."""

    def __init__(self, spark: SparkSession, path: str, initial: TierModel):
        self.spark = spark
        self.initial = initial
        self._axes = [f"centre_{name}" for name in _get_model_measures(initial)]
        self._schema = build_schema(
            batch_id=LongType(),
            cluster=IntegerType(),
            assigned=LongType(),
            weight=LongType(),
            **dict.fromkeys(self._axes, DoubleType()),
        )
        self._table = KeyedTable(spark, path, self._schema, ["batch_id", "cluster"])
        self._last: tuple[int, TierModel] | None = None

    def read(self) -> DataFrame:
        """Return the stored centres, one row per batch and cluster."""
        return self._table.read()

    def start_at(self, batch_id: int) -> tuple[TierModel, list[int]]:
        """Return the model before ``batch_id`` and the ids of stored batches to replay from that batch onwards.

        The table is read only after a restart or for a late batch; otherwise the cached latest model is used.
        """
        if self._last is not None and self._last[0] < batch_id:
            return self._last[1], []
        is_earlier = F.col("batch_id") < batch_id
        state = F.max_by(
            F.struct(F.array(*self._axes), "weight"),
            F.when(is_earlier, F.col("batch_id")),
        )
        replay_ids = F.collect_set(F.when(~is_earlier, F.col("batch_id")))
        rows = sorted(
            self.read()
            .groupBy("cluster")
            .agg(state.alias("state"), replay_ids.alias("later"))
            .collect()
        )
        centres = tuple(
            Centre(row.cluster, tuple(row.state[0]), row.state[1])
            for row in rows
            if row.state
        )
        return replace(self.initial, centres=centres) if centres else self.initial, (
            rows[0].later if rows else []
        )

    def store(
        self, base_model: TierModel, models_by_batch: dict[int, TierModel]
    ) -> None:
        """Upsert the centres for consecutive batches. ``base_model`` is the model before the first batch."""
        rows = [
            {
                "batch_id": batch_id,
                "cluster": centre.cluster,
                "assigned": centre.weight - prev_centre.weight,
                "weight": centre.weight,
                **dict(zip(self._axes, centre.position)),
            }
            for prev_model, (batch_id, model) in zip(
                [base_model, *models_by_batch.values()], models_by_batch.items()
            )
            for prev_centre, centre in zip(prev_model.centres, model.centres)
        ]
        self._table.upsert(create_local_df(self.spark, rows, self._schema).coalesce(1))
        *_, self._last = models_by_batch.items()


def start_incremental_centres(
    messages: DataFrame,
    initial: TierModel,
    folder: str,
    interval: str | None = None,
    keep_batches: int | None = None,
) -> StreamJob:
    """Start a stream that updates the centres after each batch, moving them towards their assigned points.

    Batches are applied once complete, in arrival-time order. When late points arrive for a batch that
    was already applied, the job replays from the centres stored before that batch, so no point is
    counted twice. ``keep_batches`` limits the replay window and allows older points to be evicted. A
    resumed job reuses its original initial model.
    """
    spark = messages.sparkSession
    try:
        initial = load_model(spark, f"{folder}/initial_model")
    except FileNotFoundError:
        save_model(spark, initial, f"{folder}/initial_model")
    measures = _get_model_measures(initial)
    points_df = with_batch_id(_extract_feature_rows(messages, measures)).select(
        "batch_id", *measures
    )
    buffer = BatchBuffer(spark, f"{folder}/points", points_df.schema, keep_batches)
    centre_table = CentreTable(spark, f"{folder}/table", initial)

    def apply_batches(complete_ids: list[int]) -> None:
        model, replay_ids = centre_table.start_at(complete_ids[0])
        for batch_ids in chunk_batch_ids(
            sorted({*complete_ids, *replay_ids}), BATCHES_PER_WRITE
        ):
            base_model, models_by_batch = model, {}
            for batch_id in batch_ids:
                model = models_by_batch[batch_id] = update_centres(
                    model, buffer.read([batch_id]), measures
                )
            centre_table.store(base_model, models_by_batch)

    return start_buffered_stream(
        points_df,
        buffer,
        apply_batches,
        centre_table.read,
        f"{folder}/checkpoint",
        interval,
    )
