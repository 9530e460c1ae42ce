import pytest

from tests.llm.corpora import make_edge_case_rows, table, get_texts_by_doc_id


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def odd_texts():
    return get_texts_by_doc_id(make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
