"""Tests for corpus pipeline stages, query parity with SQL, and correctness under task retries."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from carbon_strata.llm import queries, queries_sql, tasks
from carbon_strata.llm.tasks import stage
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, token_ids
from tests.llm.test_deduplication import expected_exact_dedup, expected_near_dedup


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.documents(spark, data_dir)
    outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes and result_df.subtract(docs).isEmpty()
        docs = result_df
        outputs.append(docs.select("doc_id", "text").collect())
    accepted, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for doc_id, _ in rows) for rows in outputs
    )

    labels = fetch_sql_rows(data_dir, "SELECT doc_id, quality FROM labels")
    assert sum(accepted[doc_id] == quality for doc_id, quality in labels) > 0.95 * len(
        labels
    )
    assert exact_deduped == Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in expected_exact_dedup(outputs[0])
        if is_kept
    )
    assert near_deduped == Counter(
        {component for _, _, component, _ in expected_near_dedup(outputs[1])}
    )
    assert (
        len(mixed) < len(near_deduped) < len(exact_deduped) < len(accepted)
        and 1 < max(mixed.values()) <= 3
    )
    totals_df = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert dict(totals_df.collect()) == {
        doc_id: mixed[doc_id] * len(token_ids(text, 1)) for doc_id, text in outputs[3]
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_schema_and_returns_subset_of_input(
    spark, sample_dir, name, rows
):
    docs = create_corpus_df(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    actual = result_df.collect()
    assert (
        result_df.dtypes == docs.dtypes
        and set(actual) <= set(docs.collect())
        and bool(actual) == bool(rows)
    )


def test_exact_duplicates_and_source_targets_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_DUPLICATES,
    )
    assert_matches_sql(
        queries.source_mix(spark, sample_dir).drop("taken"),
        sample_dir,
        queries_sql.SOURCE_TARGETS,
    )


@pytest.mark.parametrize(
    "name",
    ["token_store_contents", "exact_duplicates", "near_duplicates", "sequence_packing"],
)
def test_results_are_unchanged_by_task_retries(spark, data_root, monkeypatch, name):
    query = getattr(queries, name)
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir).collect()
    df_type = type(spark.range(0))
    map_in_arrow = df_type.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(df_type, "mapInArrow", flaky_map_in_arrow)
    assert_rows(query(spark, data_dir), expected)


def test_chunks_respect_size_limit_without_splitting_rows():
    assert list(tasks.slice_by_size([3, 3, 3, 50, 0, 1], 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
