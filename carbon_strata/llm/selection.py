"""Apply an operator's decisions to the corpus by dropping, keeping or replicating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbon_strata.operators.groups import broadcast_if_small


def text_hash() -> Column:
    """Return a hash of ``text``, used in the decision join key to distinguish rows that share an ID."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, copies: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Emit each row of ``docs`` the number of times given by ``copies``, preserving all columns.

    ``decisions`` has one row per row of ``docs``, keyed by ``doc_id``, ``text_hash`` and any extra columns
    in ``by``. Rows with the same key are interchangeable, and a representative is chosen deterministically.
    Only decisions that change a key's row count are joined, so no text is shuffled when there are few
    enough to broadcast.
    """

    def build_join_key(hash_col: Column) -> Column:
        extra_cols = [F.col(name).cast("string").alias(name) for name in by]
        return F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), hash_col, *extra_cols
        ).alias("key")

    totals = decisions.groupBy(build_join_key(F.col("text_hash"))).agg(
        F.count("*").alias("rows"),
        F.sum(copies.cast("int")).cast("int").alias("copies"),
    )
    changes = broadcast_if_small(totals.where("rows != copies"))
    keyed_docs = docs.select(build_join_key(text_hash()), F.struct("*").alias("row"))
    result = (
        keyed_docs.join(changes, "key", "left")
        .where("rows IS NULL OR rows = 1")
        .select("row", "copies")
    )
    duplicate_keys = changes.where("rows > 1 AND copies > 0")
    if not duplicate_keys.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row")))
        representatives = (
            keyed_docs.join(duplicate_keys, "key")
            .groupBy("key", "copies")
            .agg(min_hash_row.alias("row"))
        )
        result = result.unionByName(representatives.drop("key"))
    return result.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    ).select("row.*")
