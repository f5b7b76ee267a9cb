"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import takewhile
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfledger import plain_sql
from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    FEEDS,
    PRICES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)

SCHEMAS = {feed.table: feed.schema for feed in FEEDS} | {
    "stored_products": PRODUCTS.schema,
    "stored_sellers": SELLERS.schema,
    "stored_customers": CUSTOMERS.schema,
    "stored_dates": DATES.schema,
    "stored_prices": PRICES.schema,
    "stored_reviews": REVIEWS.schema,
}

DAY = dt.date(2024, 12, 28)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def response(
    fetch_id: int,
    body: object,
    run: int = 0,
    status_code: int | None = 200,
    **request: object,
) -> dict:
    """Build a raw response dated ``run`` days after ``DAY``. The body is JSON-encoded unless it is a string or None."""
    return {
        "fetch_id": fetch_id,
        "run_date": day(run),
        "landed_at": dt.datetime.combine(day(run), dt.time(1)),
        "listing_id": 1,
        "product_id": body.get("id") or 1 if isinstance(body, dict) else 1,
        "page": 1,
        "status_code": status_code,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | request


def make_page(*elements: object, last_page: object = 1) -> dict:
    return {"data": list(elements), "paging": {"last_page": last_page}}


def make_shop_responses(runs: int = 2, products: int = 3) -> dict[str, list[dict]]:
    """Build valid responses. Each run renames every product, seller and author, and adds one review per product."""
    tables = {feed.table: [] for feed in FEEDS}
    for run in range(runs):
        ids = range(1, products + 1)
        tables["listing_responses"].append(
            response(run, make_page(*({"id": id_} for id_ in ids)), run)
        )
        for id_ in ids:
            entity = {"id": id_, "name": f"name in run {run}"}
            product = entity | {"price": 100 + run, "current_seller": entity}
            reviews = [
                {
                    "id": 100 * id_ + i,
                    "product_id": id_,
                    "rating": 1 + run,
                    "created_at": 0,
                    "created_by": entity,
                }
                for i in range(run + 1)
            ]
            tables["product_responses"].append(response(100 * run + id_, product, run))
            tables["review_responses"].append(
                response(100 * run + id_, make_page(*reviews), run, product_id=id_)
            )
    return tables


def write_mock_shop(folder: Path) -> dict[str, str]:
    """Write mock shop JSON files and return URL templates. Product n has n review pages; product 3 has no details."""
    files = {
        "listing-1-1": make_page({"id": 1}, {"id": 2}, last_page=2),
        "listing-1-2": make_page({"id": 2}, {"id": 3}),
    }
    files |= {f"product-{id_}": {"id": id_} for id_ in (1, 2)}
    for id_ in (1, 2, 3):
        for page in range(1, id_ + 1):
            files[f"review-{id_}-{page}"] = make_page(
                {"id": 10 * id_ + page, "product_id": id_}, last_page=id_
            )
    for name, document in files.items():
        (folder / f"{name}.json").write_text(json.dumps(document))
    templates = {
        "listing": "{listing_id}-{page}",
        "product": "{product_id}",
        "review": "{product_id}-{page}",
    }
    return {
        feed: f"{folder.as_uri()}/{feed}-{name}.json"
        for feed, name in templates.items()
    }


def make_date_rows(start_date: dt.date, days: int) -> list[dict]:
    dates = (start_date + dt.timedelta(days=offset) for offset in range(days))
    return [
        {
            "date_id": int(f"{date:%Y%m%d}"),
            "date": date,
            "year": date.year,
            "month": date.month,
            "day": date.day,
            "weekday": f"{date:%A}",
            "day_of_week": date.isoweekday(),
            "week_of_year": date.isocalendar().week,
            "quarter": math.ceil(date.month / 3),
            "is_weekend": date.isoweekday() > 5,
        }
        for date in dates
    ]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet, filling missing columns with nulls."""
    assert set(tables) <= set(SCHEMAS)
    for table, schema in SCHEMAS.items():
        rows = pa.Table.from_pylist(
            list(tables.get(table, ())), to_arrow_schema(schema)
        )
        pq.write_table(rows, folder / f"{table}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(Path(data_dir) / f"{table}.parquet")
            )
        for file in (
            Path(data_dir) / f"{table}.parquet" for table in ("documents", "pages")
        ):
            if file.exists():
                connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(data_dir, plain_sql.build_statement(name))


def collect_records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def tuples(result: DataFrame | pa.Table, *, by_first: bool = False) -> list[tuple]:
    """Return row tuples sorted by the first column if ``by_first``, else by a key tolerant of floating-point noise."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=itemgetter(0) if by_first else _sort_key)


def assert_results_equal(
    result: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    result, wanted = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (result, wanted)
    )
    assert result.schema.names == wanted.schema.names
    assert result.schema.types == wanted.schema.types
    for row, expected_row in zip(tuples(result), tuples(wanted), strict=False):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"
    assert result.num_rows == wanted.num_rows


def final_plan(result: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Counter[str]:
    """Run an action and sum its input (``read``) and shuffle write (``shuffled``) records from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_latest_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    metrics = Counter()
    action()
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_latest_stages()
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    return metrics


def _sort_key(row: tuple) -> tuple:
    exact = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    floats = [
        (math.isnan(value), float(f"{value:.6g}"))
        for value in row
        if isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact,
        [(is_nan, 0.0 if is_nan else value) for is_nan, value in floats],
    )


def _values_equal(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted
