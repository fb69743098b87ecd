import pytest

from tests.llm.corpus import (
    create_documents,
    make_edge_case_rows,
    create_documents_from_rows,
    with_conflicting_columns,
)


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(
        create_documents_from_rows(spark, make_edge_case_rows())
    )


@pytest.fixture
def no_documents(spark):
    return create_documents(spark, [])
