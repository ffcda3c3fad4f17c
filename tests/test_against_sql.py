"""Compare each query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import pytest

from lapledger.catalog import QUERIES
from lapledger.crosscheck import LIBRARY_DIR, SqlFiles
from tests.support import assert_same_rows, connect_duckdb

SQL = SqlFiles(LIBRARY_DIR)


@pytest.mark.parametrize(
    "query", [query for name, query in QUERIES.items() if name in SQL]
)
def test_query_matches_reference_sql(answers, data_dir, query):
    expected = (
        connect_duckdb(data_dir).sql(SQL.statement(query.__name__)).to_arrow_table()
    )
    assert_same_rows(answers[query].result(), expected)
