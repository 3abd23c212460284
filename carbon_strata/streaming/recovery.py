"""Recovery drill: inject a failure partway through a write, restart the consumer and inspect the stored results."""

from contextlib import suppress

from pyspark.sql import DataFrame

from carbon_strata.jobs.analysis import JobStopped
from carbon_strata.operators.groups import salted_join
from carbon_strata.schemas import COUNTRY_KEY
from carbon_strata.sources.results import (
    COUNTRIES,
    STATISTICS,
    STATUS,
    ResultHistory,
    ResultTables,
)
from carbon_strata.sources.stores import Store, TableSpec
from carbon_strata.sources.topics import Topic
from carbon_strata.streaming.consumer import start_consumer


class FaultInjectingStore:
    """Store wrapper that allows ``finished_writes`` full writes, then fails between the country and statistics appends."""

    def __init__(self, store: Store, finished_writes: int):
        self._store = store
        self._writes_left = finished_writes

    def append(self, table: TableSpec, df: DataFrame) -> int:
        """Append to the wrapped store, or raise ``JobStopped`` for a statistics table once the write limit is reached."""
        if table in STATISTICS.all and self._writes_left <= 0:
            raise JobStopped("recovery drill")
        self._writes_left -= table == STATUS
        return self._store.append(table, df)

    def __getattr__(self, name: str):
        return getattr(self._store, name)


def stop_and_resume(topic: Topic, store: Store, checkpoint: str) -> None:
    """Run the consumer with a failure injected at the first statistics write, then restart it twice.

    The first restart recovers the partial write and continues. The second must be a no-op.
    """
    with suppress(JobStopped):
        start_consumer(
            topic, FaultInjectingStore(store, finished_writes=0), checkpoint
        ).finish()
    for _ in range(2):
        start_consumer(topic, store, checkpoint).finish()


def join_countries_with_cluster_sizes(history: ResultHistory) -> DataFrame:
    """Left join all stored and quarantined country rows to the cluster sizes recorded in the statistics tables."""

    def read_with_quarantine(tables: ResultTables, *columns: str) -> DataFrame:
        return (
            history.read(tables.stored)
            .select(*columns)
            .union(history.read(tables.quarantine).select(*columns))
        )

    countries_df = read_with_quarantine(
        COUNTRIES,
        "batch_id",
        *COUNTRY_KEY,
        "data_points",
        "first_year",
        "last_year",
        "cluster"
    )
    cluster_sizes_df = read_with_quarantine(
        STATISTICS, "batch_id", "cluster", "num_countries"
    )
    return salted_join(
        countries_df,
        cluster_sizes_df,
        ["batch_id", "cluster"],
        "left",
        spread_by=COUNTRY_KEY,
    )
