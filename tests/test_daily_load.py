"""Tests for the daily load: reruns, failure recovery, out-of-order runs and sampling."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from shelfledger.plans import daily, star
from shelfledger.plans.audit import audit_runs
from shelfledger.plans.daily import LoadInterrupted, run_daily, summarise_runs
from shelfledger.plans.setup import compute_control_totals, open_warehouse
from shelfledger.reports.prices import price_changes
from shelfledger.schemas import (
    DIMENSIONS,
    FACTS,
    PRICES,
    PRODUCT_FEED,
    PRODUCTS,
    REJECTS,
    REVIEWS,
    SELLERS,
    TableSpec,
)
from shelfledger.session import run_concurrently, create_small_dataframe
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.locations import ManagedFolder
from shelfledger.storage.warehouse import RunLog, Warehouse
from tests.support import (
    day,
    final_plan,
    make_page,
    response,
    make_shop_responses,
    tuples,
    measure_stage_metrics,
    write_tables,
)


def collect_tables(warehouse: Warehouse) -> list[list[tuple]]:
    return run_concurrently(
        warehouse.spark, *(partial(tuples, table.read()) for table in warehouse.tables)
    )


def make_failing_publish_hook(run: int, spec: TableSpec) -> daily.PublishHook:
    def interrupt_load(run_date: dt.date, table: TableSpec) -> None:
        if (run_date, table) == (day(run), spec):
            raise LoadInterrupted

    return interrupt_load


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build two runs that include a failed response, a seller and a product with no ID, and an unlisted product."""
    tables = make_shop_responses()
    tables["product_responses"] += [
        response(900, None, status_code=None),
        response(901, {"id": 2, "price": 100, "current_seller": {"name": "nobody"}}),
        response(902, {"id": 77}),
        response(903, '{"current_seller": {"name": "nobody"}}'),
    ]
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("shop"), **tables))


@pytest.fixture(scope="module")
def undisturbed(data) -> Warehouse:
    warehouse = open_warehouse(data, None)
    run_daily(data, warehouse)
    return warehouse


def test_loads_listed_products_and_records_rejects(undisturbed):
    assert tuples(undisturbed.products.read().select("product_id", "price")) == [
        (1, 101.0),
        (2, 101.0),
        (3, 101.0),
    ]
    assert tuples(
        undisturbed.rejects.read().select("fetch_id", "feed", "reason", "raw_text"),
        by_first=True,
    ) == [
        (900, "product", "no_response", None),
        (901, "seller", "null_id", '{"seller_name":"nobody"}'),
        (903, "product", "null_id", '{"current_seller": {"name": "nobody"}}'),
    ]
    assert undisturbed.leftovers() == []


def test_reports_read_a_loaded_warehouse(spark, undisturbed):
    changes_df = price_changes(spark, undisturbed.root.uri).select(
        "product_id", "date", "previous_price", "price"
    )
    assert tuples(changes_df) == [(id_, day(1), 100.0, 101.0) for id_ in (1, 2, 3)]


def test_completed_runs_are_not_reloaded(data, undisturbed):
    assert (
        len(
            run_daily(
                data, undisturbed, before_publish=make_failing_publish_hook(0, REJECTS)
            )
        )
        == 2
    )
    assert [table.version().number for table in undisturbed.tables] == [2] * 7


def test_out_of_order_and_repeated_runs_match_baseline_and_publish_dimensions_before_facts(
    data, undisturbed
):
    warehouse = open_warehouse(data, None)
    published = []
    for run in (1, 0, 0):
        run_daily(
            data,
            warehouse,
            [day(run)],
            reload=True,
            before_publish=lambda _, table: published.append(table),
        )
    assert published == [REJECTS, *DIMENSIONS, *FACTS] * 3
    assert collect_tables(warehouse) == collect_tables(undisturbed)


def test_repeatedly_interrupted_load_matches_uninterrupted_load(
    spark, data, undisturbed, folder, monkeypatch
):
    for run, spec in [(0, SELLERS), (0, REVIEWS), (1, PRICES)]:
        warehouse = open_warehouse(data, folder.uri)
        with pytest.raises(LoadInterrupted):
            run_daily(
                data, warehouse, before_publish=make_failing_publish_hook(run, spec)
            )
        assert warehouse.table(spec).version().number == run
        assert warehouse.leftovers() == []

    with monkeypatch.context() as patch, pytest.raises(LoadInterrupted):
        patch.setattr(
            RunLog,
            "record",
            lambda _, run: make_failing_publish_hook(1, REVIEWS)(run.run_date, REVIEWS),
        )
        run_daily(data, Warehouse(spark, folder.uri))

    warehouse = Warehouse(spark, folder.uri)
    summary_df = summarise_runs(warehouse, run_daily(data, warehouse))
    assert collect_tables(warehouse) == collect_tables(undisturbed)
    assert tuples(summary_df) == tuples(
        summarise_runs(undisturbed, run_daily(data, undisturbed))
    )


def test_orphaned_files_from_killed_load_are_reported_but_never_published(
    data, undisturbed, monkeypatch
):
    warehouse = open_warehouse(data, None)
    with monkeypatch.context() as patch, pytest.raises(LoadInterrupted):
        patch.setattr(ManagedFolder, "remove", lambda _, keep=(): None)
        run_daily(data, warehouse, before_publish=make_failing_publish_hook(1, PRICES))
    orphaned_paths = warehouse.leftovers()
    run_daily(data, warehouse)
    assert collect_tables(warehouse) == collect_tables(undisturbed)
    assert (
        len(orphaned_paths) == len(["staging", *FACTS])
        and warehouse.leftovers() == orphaned_paths
    )


def test_multi_pass_summary_matches_single_pass(data, undisturbed, monkeypatch):
    monkeypatch.setattr(daily, "RUNS_PER_PASS", 1)
    warehouse = open_warehouse(data, None)
    summaries = [
        tuples(summarise_runs(target, run_daily(data, target)))
        for target in (warehouse, undisturbed)
    ]
    assert summaries[0] == summaries[1]
    assert (day(1), REVIEWS.name, 6, 3, 6) in summaries[0]


def test_products_and_reviews_use_same_sample(spark, make_dir):
    data = Dataset(spark, make_dir(**make_shop_responses(runs=1, products=9)))
    warehouse = open_warehouse(data, None)
    run_daily(data, warehouse, sample_size=4)
    loaded_ids = [
        tuples(table.read().select("product_id"))
        for table in (warehouse.products, warehouse.reviews)
    ]
    assert len(loaded_ids[0]) == 4 and loaded_ids[0] == loaded_ids[1]


def test_sampled_then_full_load_matches_full_load(spark, data, undisturbed, folder):
    report = tuples(
        daily.daily_sampled_load(spark, data.root.uri, folder.uri, sample_size=1)
    )
    warehouse = Warehouse(spark, folder.uri)
    assert warehouse.prices.read().count() == len(report) == 2
    run_daily(data, warehouse)
    assert (
        tuples(
            daily.daily_sampled_load(spark, data.root.uri, folder.uri, sample_size=1)
        )
        == report
    )
    assert collect_tables(warehouse) == collect_tables(undisturbed)


def test_small_load_avoids_shuffling_stored_tables_and_parses_each_feed_once(
    spark, make_dir, folder, monkeypatch
):
    stored_rows = [
        {"review_id": -id_, "product_id": -id_, "date_id": 20240101}
        for id_ in range(1, 20_001)
    ]
    data_dir = make_dir(
        **make_shop_responses(),
        stored_products=stored_rows,
        stored_reviews=stored_rows,
        stored_prices=stored_rows * 5,
    )
    daily.daily_warehouse_load(spark, data_dir, folder.uri, [day(0)])

    parsed_feeds = []
    original_judge_records = daily.judge_records
    monkeypatch.setattr(
        daily,
        "judge_records",
        lambda df, feed: parsed_feeds.append(feed.name)
        or original_judge_records(df, feed),
    )
    metrics = measure_stage_metrics(
        spark,
        lambda: daily.daily_sampled_load(
            spark, data_dir, folder.uri, [day(1)]
        ).collect(),
    )
    assert sorted(parsed_feeds) == ["listing", "product", "review"]
    assert metrics["shuffled"] < 500 and metrics["read"] < 2 * len(stored_rows) + 500
    counts = Warehouse(spark, folder.uri).prices.version().counts
    assert counts == {"batch_rows": 3, "rows_before": 100_003, "rows_after": 100_006}


def test_run_with_empty_listing_still_clears_prices_for_its_date(spark, make_dir):
    stored_rows = [
        {"product_id": 1, "date_id": 20241227},
        {"product_id": 1, "date_id": 20241228},
    ]
    summary_df = daily.daily_warehouse_load(
        spark,
        make_dir(
            listing_responses=[response(1, make_page())], stored_prices=stored_rows
        ),
    )
    assert {(day(0), PRICES.name, 0, 2, 1), (day(0), "dim_date", 1, 0, 1)} <= set(
        tuples(summary_df)
    )


def test_audit_rejects_run_with_duplicate_keys(data, undisturbed):
    with pytest.raises(
        ValueError, match="dim_products would get null or repeated keys"
    ):
        audit_runs(
            undisturbed,
            {PRODUCTS: star.product_rows(data.good(PRODUCT_FEED))},
            [day(0), day(1)],
        )


def test_audit_gives_same_result_with_all_stored_keys_or_only_batch_keys(
    spark, make_dir
):
    warehouse = open_warehouse(
        Dataset(spark, make_dir(stored_reviews=[{"review_id": 1}, {"review_id": 2}])),
        None,
    )

    def audit_row_counts(
        full_scan_tables: list[TableSpec], *id_run_pairs: tuple[int | None, int]
    ) -> list[tuple]:
        rows = [(id_, {"run_date": day(run)}) for id_, run in id_run_pairs]
        batch_df = create_small_dataframe(
            spark, rows, "review_id bigint, _source struct<run_date: date>"
        )
        return [
            audit.growth
            for audit in audit_runs(
                warehouse, {REVIEWS: batch_df}, [day(0), day(1)], full_scan_tables
            ).values()
        ]

    for full_scan_tables in ([], [REVIEWS]):
        assert audit_row_counts(
            full_scan_tables, (2, 0), (3, 0), (3, 1), (4, 1), (5, 1)
        ) == [(2, 2, 3), (3, 3, 5)]
        assert audit_row_counts(full_scan_tables) == [(0, 2, 2)] * 2
        for invalid_pairs in ([(None, 0)], [(2, 1), (2, 1)]):
            with pytest.raises(
                ValueError, match="fact_reviews would get null or repeated keys"
            ):
                audit_row_counts(full_scan_tables, *invalid_pairs)


def test_resumed_load_avoids_extra_scans_for_dates_keys_or_sizes(spark, make_dir):
    tables, totals = make_shop_responses(), []
    reviews = [
        {"id": -id_, "thank_count": 1, "created_at": 0} for id_ in range(1, 5001)
    ]
    tables["review_responses"] += [
        response(900, make_page(*reviews, reviews[0], None, {"id": None})),
        response(901, None),
    ]
    data_dir = make_dir(**tables, stored_reviews=[{"review_id": -1}, {"review_id": 0}])
    metrics = measure_stage_metrics(
        spark,
        lambda: totals.extend(tuples(daily.resume_interrupted_load(spark, data_dir))),
    )
    expected_scans = [
        "rejects",
        "customers",
        "dates",
        "facts",
        "audit",
        "restart's audit",
        "merged keys",
        "merge",
        "totals",
    ]
    assert metrics["read"] < len(expected_scans) * len(reviews) + 1000
    assert (REVIEWS.name, 5007, 5007, 20_024, 5000) in totals


def test_full_load_looks_up_only_excluded_products(
    spark, make_dir, folder, monkeypatch
):
    monkeypatch.setattr(daily, "FEW_PRODUCTS", 2)
    data = Dataset(spark, make_dir(**make_shop_responses(runs=2, products=4)))
    selected_keys = [
        (day(run), id_) for run in range(2) for id_ in range(1, 5) if id_ != run + 1
    ]
    products_df = create_small_dataframe(
        spark, selected_keys, "run_date date, product_id bigint"
    )
    responses_df = daily.read_product_responses(
        data, PRODUCT_FEED, products_df, [day(0), day(1)], folder
    )
    assert tuples(responses_df.select("run_date", "product_id")) == selected_keys
    assert "LeftSemi" not in final_plan(responses_df)


def test_control_totals_avoid_per_id_aggregation_in_merge_tasks(spark, make_dir):
    data = Dataset(
        spark,
        make_dir(
            **make_shop_responses(), stored_reviews=[{"review_id": 1, "thank_count": 4}]
        ),
    )
    warehouse = open_warehouse(data, None)
    run_daily(data, warehouse)
    totals_df = compute_control_totals({REVIEWS: warehouse.reviews.read()})
    assert tuples(totals_df) == [(REVIEWS.name, 7, 7, 23, 4)]
    assert "Sort" not in final_plan(totals_df)
