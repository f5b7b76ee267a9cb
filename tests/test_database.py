"""Tests for database loads, using an embedded database that runs in-process and opens no port."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from shelfledger.plans.daily import run_daily
from shelfledger.schemas import BIGINT, DOUBLE, STRING, TableSpec, struct_of
from shelfledger.session import create_small_dataframe
from shelfledger.storage.database import Database, PostgresDialect, embedded_database
from tests.support import day, final_plan, tuples

TEST_TABLE = TableSpec(
    'odd "things"', struct_of(id=BIGINT, name=STRING, price=DOUBLE), key=("id",)
)
SCHEMA = "id bigint, name string, price double"
STORED_ROWS = [
    (1, "O'Brien 🔥  ", 25990001.0),
    (2, "", None),
    (2**40, "long " * 20_000, 0.1),
]


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with embedded_database(spark) as db:
        db.create_table(TEST_TABLE)
        db.commit(
            db.staged_append(
                TEST_TABLE, create_small_dataframe(spark, STORED_ROWS, SCHEMA)
            )
        )
        yield db


def read_stored_rows(database: Database) -> list[tuple]:
    assert database.table_names() == [TEST_TABLE.name]
    return tuples(database.read(TEST_TABLE), by_first=True)


def test_values_round_trip_and_create_table_is_idempotent(database):
    database.create_table(TEST_TABLE)
    assert read_stored_rows(database) == STORED_ROWS


def test_filters_are_pushed_down_to_database(database):
    assert "*EqualTo(id,2)" in final_plan(database.read(TEST_TABLE).filter("id = 2"))


def test_upsert_overwrites_only_supplied_columns(spark, database):
    prices_df = create_small_dataframe(
        spark, [(1, None), (3, 3.0)], "id bigint, price double"
    )
    database.commit(
        database.staged_upsert(TEST_TABLE, prices_df),
        database.staged_upsert(TEST_TABLE, spark.range(2, 5)),
    )
    assert read_stored_rows(database) == [
        (1, STORED_ROWS[0][1], None),
        STORED_ROWS[1],
        (3, None, 3.0),
        (4, None, None),
        STORED_ROWS[2],
    ]


def test_failed_statement_rolls_back_transaction_and_drops_staging_tables(
    spark, database
):
    batch_df = create_small_dataframe(spark, [(3, "three", 3.0)], SCHEMA)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.commit(
            database.staged_upsert(TEST_TABLE, batch_df),
            database.staged_append(TEST_TABLE, batch_df),
        )
    assert read_stored_rows(database) == STORED_ROWS


def test_upsert_rejects_batch_with_duplicate_keys(spark, database):
    with pytest.raises(ValueError, match="repeated keys"):
        database.commit(
            database.staged_upsert(
                TEST_TABLE,
                create_small_dataframe(spark, [(3, "a", 1.0), (3, "b", 1.0)], SCHEMA),
            )
        )
    assert read_stored_rows(database) == STORED_ROWS


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [original_jdbc(*args) for _ in range(2)]
    )
    database.commit(
        database.staged_append(
            TEST_TABLE, create_small_dataframe(spark, [(0, "new", 1.0)], SCHEMA)
        )
    )
    assert read_stored_rows(database) == [(0, "new", 1.0), *STORED_ROWS]


def test_postgres_upsert_uses_on_conflict():
    sql_prefix = 'INSERT INTO t ("id", "name") SELECT "id", "name" FROM s ON CONFLICT'
    upsert = partial(PostgresDialect().upsert, "t", "s", ["id", "name"])
    assert (
        upsert(key=["id"])
        == f'{sql_prefix} ("id") DO UPDATE SET "name" = EXCLUDED."name"'
    )
    assert upsert(key=["id", "name"]) == f'{sql_prefix} ("id", "name") DO NOTHING'


def test_unsupported_dialect_is_rejected(spark):
    with pytest.raises(ValueError, match="unsupported kind of database 'other'"):
        Database(spark, "jdbc:other:name")
