"""Test every named query against its equivalent SQL, where defined, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from carbon_strata.plans.backlog_sql import PROFILES_IN_STORED_TYPES
from carbon_strata.plans.catalog import get_equivalent_sql, named_queries
from tests.compare import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def intermediate_plans_are_checked_too(spark):
    """Check the plan of every checkpointed or written DataFrame, since a job's final plan may be just a scan."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(assert_scalable(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(assert_scalable(df)))
        )
        yield


@pytest.fixture(scope="module")
def outcome_of(spark, request):
    """Yield a function returning a query's DataFrame and rows. Selected tests' queries are prefetched concurrently."""
    futures = {}

    def run_query(name: str, input_dir: str):
        result_df = QUERIES[name](spark, input_dir)
        return result_df, result_df.collect()

    def get_result(test_item: pytest.Item, input_dir: str):
        parametrized_items = [
            item
            for item in request.session.items
            if item.originalname == test_item.originalname
        ]
        for name in (item.callspec.params["name"] for item in parametrized_items):
            if (name, input_dir) not in futures:
                futures[name, input_dir] = pool.submit(run_query, name, input_dir)
        return futures[test_item.callspec.params["name"], input_dir].result()

    pool = ThreadPoolExecutor(4)
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(outcome_of, request, data_dir, name):
    result_df, rows = outcome_of(request.node, data_dir)
    assert_matches_sql(
        result_df, data_dir, get_equivalent_sql(QUERIES[name]), rows=rows
    )
    assert_scalable(result_df)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(outcome_of, request, empty_dir, name):
    result_df, rows = outcome_of(request.node, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(
            result_df, empty_dir, get_equivalent_sql(QUERIES[name]), rows=rows
        )
    else:
        assert len(rows) == {"extract_summary": 1, "approx_quartiles_wide": 7}.get(
            name, 0
        )


def test_stored_profiles_match_sql_within_decimal_tolerance(spark, data_dir):
    result_df = QUERIES["result_schema_conform"](spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, PROFILES_IN_STORED_TYPES, decimal_slack=0.00011
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
