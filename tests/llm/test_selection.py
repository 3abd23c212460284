"""Tests for applying selection decisions to rows that share a doc_id and text but differ in other columns."""

from pyspark.sql import functions as F

from carbon_strata.llm.selection import apply_decisions, text_hash


def test_tie_break_between_duplicates_is_independent_of_row_order(spark):
    def get_retained_tags(*range_args: int) -> dict:
        docs = spark.range(*range_args, numPartitions=1).selectExpr(
            "7L AS doc_id", "'same' AS text", "map(0, id) AS tags"
        )
        decisions_df = docs.select(
            "doc_id", text_hash(), (F.col("tags")[0] == 1).alias("kept")
        )
        (row,) = apply_decisions(docs, decisions_df, F.col("kept")).collect()
        return row.tags

    assert get_retained_tags(1, 6, 1) == get_retained_tags(5, 0, -1)
