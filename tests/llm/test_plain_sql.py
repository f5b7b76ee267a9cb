"""Compare corpus queries that can be expressed in SQL with their reference SQL: columns, types and all rows."""

from __future__ import annotations

import duckdb
import pytest

from shelfledger import plain_sql
from shelfledger.llm import queries
from tests.support import assert_results_equal


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.repeated_words_report,
        queries.near_duplicate_report,
    ],
)
def test_query_matches_reference_sql(spark, shop_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{shop_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            plain_sql.build_statement(query.__name__)
        ).to_arrow_table()
    assert expected.num_rows
    assert_results_equal(query(spark, shop_dir), expected)
