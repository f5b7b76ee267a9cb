"""Tests for the crawler, using a file-backed mock shop and recorded responses."""

from __future__ import annotations

import json
import time
from collections import Counter
from pathlib import Path

from shelfledger.plans import crawl, crawled_load
from shelfledger.plans.crawl import Crawler, read_crawl_log, paced_shop_crawl
from shelfledger.plans.crawled_load import crawl_and_load_warehouse
from shelfledger.schemas import FEEDS, PRODUCT_FEED, REVIEW_FEED
from shelfledger.session import create_small_dataframe, temporary_settings
from shelfledger.sources import documents
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.shop import HttpClient, Pace, Response, fetch_rate_limited
from shelfledger.storage.warehouse import Warehouse
from tests.support import (
    DAY,
    assert_results_equal,
    expected_result,
    write_mock_shop,
    make_page,
    collect_records,
    response,
    make_shop_responses,
    tuples,
)


class ScriptedClient:
    """Fake client that records each fetch and returns the next status code in the request's script."""

    may_answer_differently = True

    def __init__(self) -> None:
        self.events = []

    def fetch(self, feed, request, attempt) -> Response:
        self.events.append("fetch")
        return Response(request["script"][attempt - 1], "{}")


def test_rate_limiter_pauses_five_seconds_after_every_ten_requests(monkeypatch):
    client = ScriptedClient()
    monkeypatch.setattr(time, "sleep", client.events.append)
    rows = list(
        fetch_rate_limited(client, "product", [{"script": [200]}] * 23, Pace(lanes=1))
    )
    assert client.events == [
        *["fetch"] * 10,
        5.0,
        *["fetch"] * 10,
        5.0,
        *["fetch"] * 3,
        5.0,
    ]
    assert Counter(row["batch"] for row in rows) == {1: 10, 2: 10, 3: 3}


def test_retries_only_transient_failures_and_records_exceptions_as_rows():
    scripts = [[429, 503, 200], [404], [500, 500, 500, 200], []]
    requests = [{"script": script} for script in scripts]
    rows = list(
        fetch_rate_limited(ScriptedClient(), "product", requests, Pace(pause_seconds=0))
    )
    assert [row["status_code"] for row in rows] == [
        429,
        503,
        200,
        404,
        500,
        500,
        500,
        None,
        None,
        None,
    ]
    assert rows[-1]["error"].startswith("IndexError")


def test_http_200_is_retried_only_if_body_is_truncated_or_empty():
    bodies = ['{"id": 1}\n', '{"id": ', "", None]
    assert [Response(200, body).is_worth_retrying for body in bodies] == [
        False,
        True,
        True,
        True,
    ]


def test_crawl_follows_pagination_and_rerun_fetches_only_failed_requests(
    spark, tmp_path, folder
):
    client = HttpClient(write_mock_shop(tmp_path))
    landing = Dataset(spark, folder.uri)
    crawler = Crawler(
        client, landing, Pace(pause_seconds=0, lanes=2, attempts=1, save_every=1)
    )
    listings_df = create_small_dataframe(
        spark, [(DAY, 1)] * 2, "run_date date, listing_id bigint"
    )

    def count_log_entries() -> Counter:
        return Counter(
            tuples(
                read_crawl_log(landing).select(
                    "feed", "requested_id", "page", "outcome"
                )
            )
        )

    crawler.crawl(listings_df)
    initial_counts = count_log_entries()
    assert initial_counts == Counter(
        [
            *(("listing", 1, page, "ok") for page in (1, 2)),
            *(("product", id_, None, "ok") for id_ in (1, 2)),
            ("product", 3, None, "no_response"),
            *(
                ("review", id_, page, "ok")
                for id_ in (1, 2, 3)
                for page in range(1, id_ + 1)
            ),
        ]
    )

    Path(tmp_path / "product-3.json").write_text(json.dumps({"id": 3}))
    crawler.crawl(listings_df)
    assert count_log_entries() - initial_counts == Counter([("product", 3, None, "ok")])
    assert landing.good(REVIEW_FEED).select("fetch_id").distinct().count() == 6


def test_replayed_crawl_fetches_listed_products_in_rate_limited_batches(
    spark, shop_dir
):
    log = collect_records(paced_shop_crawl(spark, shop_dir))
    listed = {
        (row["run_date"], row["product_id"])
        for row in expected_result("good_entries", shop_dir).to_pylist()
    }
    requested = {
        feed: {
            (row["run_date"], row["requested_id"]) for row in log if row["feed"] == feed
        }
        for feed in ("product", "review")
    }
    assert (
        requested["product"] and requested["product"] == requested["review"] <= listed
    )
    assert len({(row["feed"], row["fetch_id"]) for row in log}) == len(log)
    assert {"ok", "bad_status", "no_response", "not_json"} <= {
        row["outcome"] for row in log
    }
    assert (
        max(Counter(row["batch"] for row in log if row["feed"] == "product").values())
        == 10
    )
    recorded = expected_result("judged_responses", shop_dir).select(
        ["feed", "fetch_id", "status_code"]
    )
    replayed = {
        (row["feed"], row["fetch_id"], row["status_code"])
        for row in log
        if row["outcome"] != "unrecorded"
    }
    assert replayed <= set(tuples(recorded))
    assert {row["status_code"] for row in log if row["outcome"] == "unrecorded"} == {
        None
    }


def test_rate_limit_applies_across_lanes_and_replay_finds_success_after_failures(
    spark, make_dir, folder
):
    tables = make_shop_responses(runs=1, products=12)
    tables["product_responses"] += [
        response(-fetch_id, None, status_code=500) for fetch_id in range(1, 5)
    ]
    rate_limit = Pace(batch_size=3, pause_seconds=0.3, lanes=8, save_every=None)
    assert {
        row["outcome"]
        for row in collect_records(
            paced_shop_crawl(spark, make_dir(**tables), folder.uri, rate_limit)
        )
    } == {"ok"}
    timestamps = sorted(
        row["landed_at"]
        for feed in FEEDS
        for row in collect_records(Dataset(spark, folder.uri).responses(feed))
    )
    assert len(timestamps) == 25
    assert all(
        (later - earlier).total_seconds() >= 0.3
        for earlier, later in zip(timestamps, timestamps[3:], strict=False)
    )


def test_unthrottled_lane_is_split_across_tasks_and_preserves_numbering(
    spark, make_dir, folder, monkeypatch
):
    monkeypatch.setattr(crawl, "REQUESTS_PER_STRETCH", 7)
    data_dir = make_dir(
        listing_responses=make_shop_responses(runs=1, products=40)["listing_responses"]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        log_df = paced_shop_crawl(
            spark, data_dir, folder.uri, Pace(pause_seconds=0, lanes=1, save_every=None)
        )
    requests = tuples(
        log_df.filter("feed = 'product'").select("requested_id", "batch", "fetch_id")
    )
    assert requests == [
        (index + 1, index // 10 + 1, requests[0][2] + index) for index in range(40)
    ]
    assert len(Dataset(spark, folder.uri).responses(PRODUCT_FEED).inputFiles()) > 1


def test_crawl_and_load_skips_incomplete_reviews_and_is_idempotent(
    spark, make_dir, folder
):
    tables = make_shop_responses(runs=1, products=3)
    tables["product_responses"][2]["status_code"] = 503
    tables["review_responses"][1:] = [
        response(2, make_page({"id": 20, "product_id": 2}, last_page=2), product_id=2)
    ]
    data_dir = make_dir(**tables)
    for _ in range(2):
        report_df = crawl_and_load_warehouse(spark, data_dir, folder.uri).drop(
            "run_date", "name", "seller_id"
        )
        assert tuples(report_df, by_first=True) == [
            (1, "ok", "ok", 100.0, 1),
            (2, "ok", "failed", 100.0, 0),
            (3, "failed", "unrecorded", None, 0),
        ]
        assert {
            table.version().number for table in Warehouse(spark, folder.uri).tables
        } == {1}


def test_load_and_report_share_review_page_validation(spark, make_dir, monkeypatch):
    parsed_dfs = []
    original_judge_pages = documents.judge_pages
    original_run_daily = crawled_load.run_daily

    def run_daily_with_spy(*args, **kwargs):
        monkeypatch.setattr(
            documents,
            "judge_pages",
            lambda df, schema: parsed_dfs.append(df)
            or original_judge_pages(df, schema),
        )
        return original_run_daily(*args, **kwargs)

    monkeypatch.setattr(crawled_load, "run_daily", run_daily_with_spy)
    report_df = crawl_and_load_warehouse(spark, make_dir(**make_shop_responses(runs=1)))
    assert tuples(report_df.select("review_outcome", "reviews")) == [("ok", 1)] * 3
    assert sum(REVIEW_FEED.subject in df.columns for df in parsed_dfs) == len(
        ["records", "completeness"]
    )


def test_malformed_review_pages_are_reported_consistently_for_new_and_loaded_runs(
    spark, make_dir, folder
):
    tables = make_shop_responses(runs=2, products=7) | {"review_responses": []}
    for run in range(2):
        # The malformed responses are synthetic. The last product has no response of its own.
        responses = [
            (
                1,
                1,
                make_page({"id": 10, "product_id": 1}, None, {"id": None}, last_page=2),
            ),
            (1, 2, make_page({"id": 10, "product_id": 1}, {"id": 11, "product_id": 1})),
            (2, 1, make_page({"id": 20, "product_id": 2}, last_page=3)),
            (2, 3, make_page({"id": 21, "product_id": 2})),
            (3, 1, make_page({"id": 30, "product_id": 3}, last_page=0)),
            (4, 1, make_page({"id": 40, "product_id": 4}, last_page=None)),
            (5, 1, make_page()),
            (6, 1, None),
            (None, 1, make_page({"id": 70, "product_id": 7})),
        ]
        for index, (id_, page_number, body) in enumerate(responses):
            tables["review_responses"] += [
                response(100 * run + index, body, run, product_id=id_, page=page_number)
            ] * 2
    data_dir = make_dir(**tables)
    crawl_and_load_warehouse(spark, data_dir, folder.uri, [DAY])
    report_df = crawl_and_load_warehouse(spark, data_dir, folder.uri)
    outcomes = [
        ("ok", 2),
        ("failed", 0),
        ("ok", 0),
        ("failed", 0),
        ("ok", 0),
        ("failed", 0),
        ("unrecorded", 0),
    ]
    expected = [(id_, *outcome) for id_, outcome in enumerate(outcomes, start=1)]
    assert tuples(
        report_df.select("product_id", "review_outcome", "reviews")
    ) == sorted(expected * 2)
    assert_results_equal(
        report_df, expected_result("crawl_and_load_warehouse", data_dir)
    )


def test_crawl_with_empty_input_sends_no_requests(spark, empty_dir):
    assert paced_shop_crawl(spark, empty_dir).isEmpty()
