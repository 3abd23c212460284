"""Tier labels for cluster IDs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for clusters 0, 1 and 2.
TIER_LABELS = ("Low", "Mid", "High")


def tier_label(cluster_id: Column, labels: Sequence[str] = TIER_LABELS) -> Column:
    """Return the label for a cluster ID, falling back to ``cluster_<id>``."""
    return F.coalesce(
        F.get(F.lit(list(labels)), cluster_id),
        F.concat(F.lit("cluster_"), cluster_id.cast("string")),
    )
