"""Tests that warehouse jobs are idempotent and persist the expected output."""

from __future__ import annotations

import inspect
import json
from functools import partial

from shelfledger.catalog import JOBS
from shelfledger.plans.backfill import backfill_missed_runs
from shelfledger.plans.history import compact_price_history
from shelfledger.plans.parsing import parse_product_documents
from shelfledger.plans.table_loads import versioned_customer_snapshots
from shelfledger.plans.threads import load_review_threads
from shelfledger.quality.recovery import RECOVERED_TABLE, recover_quarantined_products
from shelfledger.reports.sketches import approx_distinct_reviewers
from shelfledger.schemas import TableSpec
from shelfledger.session import run_concurrently
from shelfledger.storage import keyed_table
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.warehouse import Warehouse
from tests.support import (
    DAY,
    make_date_rows,
    day,
    make_page,
    response,
    make_shop_responses,
    tuples,
)


def test_all_warehouse_jobs_are_idempotent(spark, make_dir, folder):
    data_dir = make_dir(**make_shop_responses())

    def assert_idempotent(name: str) -> None:
        first, second = (
            tuples(JOBS[name](spark, data_dir, warehouse_dir=(folder / name).uri))
            for _ in range(2)
        )
        assert first == second, name

    job_names = [
        name
        for name, job in JOBS.items()
        if "warehouse_dir" in inspect.signature(job).parameters
    ]
    run_concurrently(spark, *(partial(assert_idempotent, name) for name in job_names))


def test_new_run_adds_exactly_one_snapshot_across_compaction(
    spark, make_dir, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    for runs, latest_version in [(2, 2), (2, 2), (3, 4)]:
        snapshots_df = versioned_customer_snapshots(
            spark, make_dir(**make_shop_responses(runs, products=1)), folder.uri
        )
        assert tuples(snapshots_df.select("version", "name")) == [
            (run + 1, f"name in run {run}") for run in range(runs)
        ]
        assert Warehouse(spark, folder.uri).customers.version().number == latest_version


def test_backfill_publishes_latest_run_first(spark, make_dir, folder):
    backfill_missed_runs(
        spark, make_dir(**make_shop_responses(runs=3, products=1)), folder.uri
    )
    products = Warehouse(spark, folder.uri).products
    assert [products.version(number).label for number in (1, 2, 3)] == [
        f"run {day(run)}" for run in (2, 0, 1)
    ]
    assert tuples(products.read_versions([1, 2, 3]).select("name").distinct()) == [
        ("name in run 2",)
    ]


def test_price_rows_with_null_keys_are_quarantined(spark, make_dir, folder):
    prices = [
        {"product_id": 1, "date_id": 20241228, "price": 1.0},
        {"product_id": 1, "price": 2.0},
        {"price": 3.0},
    ]
    assert (
        compact_price_history(spark, make_dir(stored_prices=prices), folder.uri).count()
        == 1
    )
    quarantined_df = spark.read.parquet((folder / "quarantine").uri)
    assert tuples(quarantined_df.select("price", "reason")) == [
        (2.0, "null_key"),
        (3.0, "null_key"),
    ]


def test_persisted_monthly_sketches_are_mergeable(spark, make_dir, folder):
    customer_dates = [(1, 20241231), (2, 20241231), (2, 20250101), (3, 20250101)]
    reviews = [
        {"review_id": id_, "customer_id": customer_id, "date_id": date_id}
        for id_, (customer_id, date_id) in enumerate(customer_dates)
    ]
    approx_distinct_reviewers(
        spark,
        make_dir(stored_reviews=reviews, stored_dates=make_date_rows(DAY, 9)),
        folder.uri,
    )
    sketches_df = spark.read.parquet(folder.uri)
    assert tuples(sketches_df.selectExpr("month", "hll_sketch_estimate(authors)")) == [
        (1, 2),
        (12, 2),
    ]
    assert tuples(
        sketches_df.selectExpr("hll_sketch_estimate(hll_union_agg(authors))")
    ) == [(3,)]


def test_newer_review_version_replaces_entire_thread(spark, make_dir, folder):
    # The reviews and comments are synthetic test data.
    old = {
        "id": 1,
        "content": "old",
        "comments": [{"from": "a", "content": "gone"}] * 6,
    }
    comments = [
        None,
        '{"from":"quoted"}',
        {"from": 1.5, "content": ""},
        [],
        {"content": {"a": [1]}},
    ]
    new = [
        {"id": 1, "content": 'a "b"\n', "comments": comments},
        {"id": 2, "comments": json.dumps([{"from": "x"}])},
    ]
    for run, reviews in [(0, [old]), (1, new), (0, [old])]:
        pages = [response(run, make_page(*reviews), run)]
        messages_df = load_review_threads(
            spark, make_dir(review_responses=pages), folder.uri
        ).drop("product_id")
    assert set(tuples(messages_df)) == {
        (1, 0, None, 'a "b"\n'),
        (1, 3, "1.5", ""),
        (1, 5, None, '{"a":[1]}'),
        (2, 0, None, None),
    }


def test_recovery_is_idempotent_and_keeps_unrecoverable_products_quarantined(
    spark, make_dir, folder
):
    recoverable = [
        {
            "id": 1,
            "price": "007.50",
            "quantity_sold": {"value": 3},
            "categories": [{"id": 4}],
            "brand": "",
        },
        {"id": 2, "quantity_sold": {}, "brand": '{"name":"x"}'},
    ]
    unrecoverable = [
        {"id": 3, "price": price} for price in ("1.", "-1", "1e3", "1\n", "١")
    ]
    unrecoverable += [
        {"id": 3, "categories": [[{"id": 4}]]},
        {"id": 3, "quantity_sold": {"value": "3"}},
        {"brand": "b"},
    ]
    responses = [
        response(fetch_id, body)
        for fetch_id, body in enumerate([*recoverable, *unrecoverable, {"id": 2}])
    ]
    data_dir = make_dir(product_responses=responses * 2)
    for _ in range(2):
        report = tuples(
            recover_quarantined_products(spark, data_dir, folder.uri).drop("run_date"),
            by_first=True,
        )
        assert report == [
            (0, True, 1, 7.5, None, None, 3, 4, "", True),
            (1, True, 2, None, None, None, None, None, '{"name":"x"}', False),
            *(
                (fetch_id, False, *[None] * 7, False)
                for fetch_id in range(2, 2 + len(unrecoverable))
            ),
        ]
    quarantined_rows = tuples(
        Warehouse(spark, folder.uri).rejects.read().select("fetch_id", "raw_text")
    )
    assert [json.loads(text) for _, text in quarantined_rows] == unrecoverable
    recovered_spec = TableSpec(
        RECOVERED_TABLE, parse_product_documents(spark, data_dir).schema, ("fetch_id",)
    )
    recovered = KeyedTable(folder, recovered_spec)
    assert list(recovered.version().column_types) == recovered_spec.columns
    assert tuples(
        recovered.scan(recovered.version().folders).select("fetch_id", "requested_id")
    ) == [(0, 1), (1, 2)]
