"""Every query with a SQL statement returns exactly the rows DuckDB computes
from that statement over the same tables, on the small scale and on the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from table_rows import rows_of_duckdb, rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.plans import sql_statement, sql_statement_names

NAMES = sql_statement_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, name, folder):
    tables_dir = tables(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = rows_of_duckdb(sql_statement(name), tables_dir)
    assert df.columns == cols
    assert rows_of_spark(df) == expected
