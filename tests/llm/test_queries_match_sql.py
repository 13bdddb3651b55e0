"""Check that corpus queries with a SQL equivalent return the same rows as the reference SQL."""

import duckdb
import pytest

from cartflow.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, small_shop, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(f"{small_shop}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(collect_rows(query(spark, small_shop)), expected.to_pylist())
