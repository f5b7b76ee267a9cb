"""End-to-end CLI tests, from an empty directory to a generated report."""

from __future__ import annotations

import json

from shelfledger.catalog import JOBS
from shelfledger.cli import main
from shelfledger.schemas import PRODUCTS
from shelfledger.storage.database import Database, embedded_database
from shelfledger.storage.warehouse import Warehouse
from tests.support import (
    DAY,
    make_date_rows,
    day,
    write_mock_shop,
    make_shop_responses,
    tuples,
)


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_crawl_load_compact_report_and_restore(spark, tmp_path, capsys):
    shop, landing, warehouse, report = (
        str(tmp_path / name) for name in ("shop.json", "landing", "tables", "report")
    )
    (tmp_path / "shop.json").write_text(json.dumps({"urls": write_mock_shop(tmp_path)}))
    main(
        [
            "crawl",
            "1",
            "--shop",
            shop,
            "--data",
            landing,
            "--run-date",
            str(DAY),
            "--pause",
            "0",
        ]
    )
    main(["load", "--data", landing, "--warehouse", warehouse])
    main(["compact", "--warehouse", warehouse])
    main(["run", "product_rating_summary", "--data", warehouse, "--output", report])
    assert tuples(spark.read.parquet(report).select("product_id", "reviews")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert Warehouse(spark, warehouse).reviews.version().changes == []

    main(["restore", "fact_reviews", "0", "--warehouse", warehouse])
    main(["versions", "fact_reviews", "--warehouse", warehouse])
    assert capsys.readouterr().out.endswith(
        f"1: run {DAY}, load 1, all products\n2: compacted\n3: restored 0\n"
    )
    assert Warehouse(spark, warehouse).reviews.read().isEmpty()


def test_loads_run_date_range_into_database(spark, make_dir, tmp_path):
    with embedded_database(spark) as database:
        config_path = tmp_path / "database.json"
        config_path.write_text(json.dumps({"url": database.url, "connections": 2}))
        main(
            [
                "load-database",
                f"--data={make_dir(**make_shop_responses())}",
                f"--database={config_path}",
                f"--last-run={day(0)}",
            ]
        )
        assert tuples(
            Database(spark, database.url).read(PRODUCTS).select("name").distinct()
        ) == [("name in run 0",)]


def test_sql_command_queries_tables_by_name(spark, make_dir, folder):
    data_dir = make_dir(
        stored_sellers=[{"seller_id": 4}],
        stored_reviews=[{"review_id": 1, "seller_id": 4}],
    )
    query = "SELECT review_id FROM fact_reviews JOIN dim_sellers USING (seller_id)"
    main(["sql", query, "--data", data_dir, "--output", folder.uri])
    assert tuples(spark.read.parquet(folder.uri)) == [(1,)]


def test_run_command_passes_parameters_to_job(spark, make_dir, folder):
    prices = [{"product_id": 1, "price": 5.0, "date_id": 20241228}]
    data_dir = make_dir(stored_prices=prices, stored_dates=make_date_rows(DAY, 1))
    main(
        [
            "run",
            "catalog_as_of_date",
            "--data",
            data_dir,
            "--output",
            folder.uri,
            "--set",
            f"as_of={day(3)}",
        ]
    )
    assert tuples(spark.read.parquet(folder.uri).select("age_days", "price")) == [
        (3, 5.0)
    ]
