"""Corpus fixtures shared by all operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(fields.values()) for fields in table.to_pylist()]


@pytest.fixture(params=["odd", "blank", "empty", "sample"])
def rows(request, sample_rows) -> list[tuple]:
    """Parametrize a test over edge-case rows, blank texts, an empty corpus and the sample documents."""
    return {
        "odd": EDGE_CASE_ROWS,
        "blank": EDGE_CASE_ROWS[:3],
        "empty": [],
        "sample": sample_rows,
    }[request.param]
