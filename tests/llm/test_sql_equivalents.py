import duckdb
import pytest

from plumbline.llm import queries, queries_sql
from tests.llm.corpora import get_test_data_folder
from tests.support.compare import assert_same_rows

SQL_EQUIVALENTS = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.top_k_search: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, query):
    folder = get_test_data_folder("sf0.01")
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = connection.sql(SQL_EQUIVALENTS[query])
    actual = query(spark, folder)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
