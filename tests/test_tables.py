"""Tests for versioned tables: read semantics and on-disk state."""

from __future__ import annotations

import random
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from shelfledger.functions.calendar import python_date_to_id
from shelfledger.plans import star
from shelfledger.schemas import (
    BIGINT,
    PRICES,
    SOURCE_TYPE,
    STRING,
    TableSpec,
    struct_of,
)
from shelfledger.session import create_small_dataframe
from shelfledger.storage import daily_table, keyed_table
from shelfledger.storage.clustered_table import ClusteredTable
from shelfledger.storage.daily_table import DailyTable
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import materialize, temporary_steps
from shelfledger.storage.tables import COMPACTED, publish_in_order
from tests.support import day, final_plan, tuples, measure_stage_metrics

TEST_TABLE = TableSpec(
    "things", struct_of(id=BIGINT, name=STRING, size=BIGINT), key=("id",)
)
SCHEMA = "id bigint, name string, size bigint"


def create_df_with_source(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a source ordering column from (run, fetch_id, *values) tuples."""
    rows = [(day(run), fetch_id, 0, *values) for run, fetch_id, *values in rows]
    batch_df = create_small_dataframe(
        spark, rows, f"run_date date, fetch_id bigint, position int, {schema}"
    )
    return batch_df.select("*", star.source_order_column()).drop(
        *SOURCE_TYPE.fieldNames()
    )


def create_prices_df(spark, *rows: tuple) -> DataFrame:
    """Create a prices DataFrame from (run, fetch_id, product_id, price) tuples."""
    rows_with_date_id = [(*row, python_date_to_id(day(row[0]))) for row in rows]
    return create_df_with_source(
        spark, rows_with_date_id, "product_id bigint, price double, date_id bigint"
    )


@pytest.fixture
def things(spark, folder) -> KeyedTable:
    create_small_dataframe(
        spark, [(1, "one", 10), (2, "two", 20)], SCHEMA
    ).write.parquet((folder / "stored").uri)
    table = KeyedTable(folder, TEST_TABLE)
    table.create(folder / "stored")
    return table


@pytest.fixture
def prices(spark, folder) -> DailyTable:
    rows = [
        (1, 5.0, 20241227),
        (1, 5.0, 20241227),
        (1, 6.0, 20241228),
        (9, 7.0, 20241229),
        (None, 8.0, None),
    ]
    create_small_dataframe(
        spark, rows, "product_id bigint, price double, date_id bigint"
    ).write.parquet((folder / "days").uri)
    table = DailyTable(folder, PRICES)
    table.create(folder / "days", copy=True)
    return table


def test_out_of_order_upserts_match_dict_merge_across_compactions(
    spark, things, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    rng = random.Random(1)
    records = [
        (rng.randrange(3), n, rng.randrange(2, 12), rng.choice(["a", "", None]), n)
        for n in range(36)
    ]
    incoming_records = rng.sample(records * 2, 72)
    for start in range(0, len(incoming_records), 12):
        monkeypatch.setattr(keyed_table, "REWRITE_SHARE", 1000 if start < 40 else 0)
        things.upsert(
            create_df_with_source(spark, incoming_records[start : start + 12], SCHEMA)
        )

    expected = {1: (1, "one", 10), 2: (2, "two", 20)} | {
        record[2]: record[2:] for record in sorted(records)
    }
    assert tuples(things.read(), by_first=True) == sorted(expected.values())
    assert len(things.version().changes) <= 2
    assert things.unused_folders() == []


def test_merge_on_read_scans_base_rows_once_without_shuffling_them(spark, folder):
    spark.range(5000).selectExpr("id", "string(id) AS name").write.parquet(
        (folder / "stored").uri
    )
    table = KeyedTable(folder, TEST_TABLE)
    table.create(folder / "stored")
    table.upsert(create_df_with_source(spark, [(1, 1, 7, "newer", 0)], SCHEMA))
    metrics = measure_stage_metrics(spark, table.read().collect)
    assert metrics["read"] < 5010 and metrics["shuffled"] < 10

    table.compact()
    table.upsert(create_df_with_source(spark, [(0, 1, 7, "late", 0)], SCHEMA))
    assert measure_stage_metrics(spark, table.read().collect)["shuffled"] < 10
    assert (
        sum(
            "FileScan" in line and "name#" in line
            for line in final_plan(table.read()).splitlines()
        )
        == 2
    )
    assert (7, "newer", 0) in tuples(table.read())


def test_small_batch_lookup_skips_most_of_large_clustered_table(spark, folder):
    table = ClusteredTable(folder, TEST_TABLE, "size")
    table.create()
    table.upsert(
        spark.range(200_000).selectExpr("id", "id DIV 2 AS size"), rewrite=True
    )
    table.upsert(
        spark.range(1, 400_000, 2).selectExpr("id", "'new' AS name", "id DIV 2 AS size")
    )
    matching_df = table.read_matching(spark.range(2).toDF("size")).select("id", "name")
    assert tuples(matching_df, by_first=True) == [
        (0, None),
        (1, "new"),
        (2, None),
        (3, "new"),
    ]
    assert (
        0
        < measure_stage_metrics(spark, matching_df.distinct().collect)["read"]
        < 400_000 / 10
    )


def test_upsert_preserves_omitted_columns_and_writes_explicit_nulls(spark, things):
    things.upsert(
        create_small_dataframe(spark, [(1, None), (3, 30)], "id bigint, size bigint")
    )
    assert tuples(things.read(), by_first=True) == [
        (1, "one", None),
        (2, "two", 20),
        (3, None, 30),
    ]


def test_insert_absent_leaves_existing_rows_unchanged(spark, things):
    things.insert_absent(
        create_small_dataframe(spark, [(2, "other", 0), (3, "three", 30)], SCHEMA)
    )
    assert tuples(things.read()) == [(1, "one", 10), (2, "two", 20), (3, "three", 30)]


def test_earlier_versions_can_be_read_and_restored(spark, things):
    changes = [(1, None, None, True), (2, "new", 21, False)]
    things.upsert(
        create_small_dataframe(spark, changes, f"{SCHEMA}, _deleted boolean"), "edit"
    )
    assert things.compact().label == COMPACTED
    assert things.last_load().label == "edit"
    things.restore(0)
    history_df = things.read_versions(things.version_numbers()).select(
        "version", "name"
    )
    assert tuples(history_df) == [
        (0, "one"),
        (0, "two"),
        (1, "new"),
        (2, "new"),
        (3, "one"),
        (3, "two"),
    ]


def test_copied_table_reads_its_own_files(spark, things, folder, tmp_path):
    things.upsert(
        create_small_dataframe(spark, [(3, "three", 30)], SCHEMA), rewrite=True
    )
    copy_path = shutil.copytree(folder.uri, tmp_path / "copy")
    df = KeyedTable(Location(spark, str(copy_path)), TEST_TABLE).read()
    assert df.count() == 3 and all(
        file.startswith(copy_path.as_uri()) for file in df.inputFiles()
    )


def test_resolves_latest_version_for_any_version_count(things, folder):
    for number in range(1, 12):
        assert (
            things.restore(0).number
            == KeyedTable(folder, TEST_TABLE).version().number
            == number
        )
    with pytest.raises(FileNotFoundError):
        things.version(12)


def test_unpublished_draft_is_invisible_to_readers_and_cleaned_up(spark, things):
    with things.draft_upsert(
        create_small_dataframe(spark, [(3, "three", 30)], SCHEMA)
    ) as draft:
        assert draft.read_written().count() == 1
        assert things.read().count() == 2
    assert not draft.folder.exists()
    assert list(things.version_numbers()) == [0]


def test_concurrent_write_conflict_rejects_second_commit(spark, things, folder):
    with pytest.raises(FileExistsError), things.draft_upsert(
        create_small_dataframe(spark, [(3, "slow", 0)], SCHEMA)
    ) as draft:
        KeyedTable(folder, TEST_TABLE).upsert(
            create_small_dataframe(spark, [(3, "quick", 0)], SCHEMA)
        )
        draft.publish_next()
    assert (3, "quick", 0) in tuples(things.read())
    assert things.unused_folders() == []


def test_null_key_aborts_publish_for_all_tables_in_load(spark, things, prices):
    valid_draft = prices.draft_replace_days(
        create_prices_df(spark, (0, 1, 1, 1.0)), [day(0)]
    )
    invalid_draft = things.draft_upsert(
        create_small_dataframe(spark, [(None, "nameless", 0)], SCHEMA)
    )
    with pytest.raises(Exception, match="things has a row without id"):
        publish_in_order(spark, [valid_draft, invalid_draft], "load")
    assert prices.version().number == things.version().number == 0
    assert prices.unused_folders() == things.unused_folders() == []


def test_upsert_rejects_unknown_columns_and_unexpected_run_dates(spark, things):
    with pytest.raises(ValueError, match="no column colour"):
        things.upsert(
            create_small_dataframe(spark, [(1, "red")], "id bigint, colour string")
        )
    with pytest.raises(Exception, match="other runs"):
        publish_in_order(
            spark,
            [
                things.draft_upsert(
                    create_df_with_source(spark, [(1, 1, 1, "", 0)], SCHEMA), [day(0)]
                )
            ],
            "load",
        )


def test_create_rejects_existing_table_with_different_spec(things, folder):
    things.create()
    with pytest.raises(ValueError, match="things exists with"):
        KeyedTable(folder, replace(TEST_TABLE, key=("name",))).create()


def test_create_rejects_existing_files_with_duplicate_keys(spark, folder):
    create_small_dataframe(spark, [(1, "one", 10)] * 2, SCHEMA).write.parquet(
        (folder / "stored").uri
    )
    with pytest.raises(ValueError, match="repeated keys"):
        KeyedTable(folder, TEST_TABLE).create(folder / "stored", copy=True)
    assert (folder / "stored").exists()
    assert not KeyedTable(folder, TEST_TABLE).version_numbers()


def test_replace_days_overwrites_only_target_partitions_even_with_no_rows(
    spark, prices
):
    for _ in range(2):
        prices.replace_days(
            create_prices_df(spark, (0, 1, 2, 1.0), (0, 2, 2, 2.0)), [day(0), day(1)]
        )
    assert tuples(prices.read().select("price")) == [(2.0,), (5.0,), (5.0,), (8.0,)]
    with pytest.raises(ValueError, match="other days"):
        prices.replace_days(create_prices_df(spark, (3, 1, 2, 1.0)), [day(0)])


def test_merge_days_accumulates_batches_and_keeps_latest_by_source_order(
    spark, prices, monkeypatch
):
    monkeypatch.setattr(daily_table, "MAX_PIECES_PER_DAY", 2)
    for row in [(0, 5, 2, 1.0), (0, 1, 3, 2.0), (0, 4, 2, 3.0), (0, 6, 3, 4.0)]:
        publish_in_order(
            spark,
            [prices.draft_merge_days(create_prices_df(spark, row), [day(0)])],
            "piece",
        )
    assert tuples(
        prices.read().filter("date_id = 20241228").select("product_id", "price")
    ) == [(2, 1.0), (3, 4.0)]
    assert len(prices.version().changes) == 2


def test_materialized_steps_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    with temporary_steps(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_local_session_without_checkpoint_dir_cleans_up_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    script = (
        "from shelfledger.session import start_session; from shelfledger.storage.scratch import shared_folder; "
        "folder = shared_folder(start_session('local[1]')); (folder / 'note').publish_text('kept for now'); "
        "print(folder.qualified)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], text=True
    )
    temp_dir = Path(stdout.strip().removeprefix("file:")).parent
    assert (
        temp_dir.name.startswith("shelfledger-")
        and temp_dir.parent.exists()
        and not temp_dir.exists()
    )
