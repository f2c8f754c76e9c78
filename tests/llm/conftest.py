import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Edge cases: nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate id."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
