"""The daily job: listing pages determine which product details and reviews are loaded into the six warehouse tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import find_new_rows, latest_per_key, union_all
from shelfledger.plans import star
from shelfledger.plans.audit import LoadCounts, audit_runs
from shelfledger.plans.collection import SAMPLE_SIZE, select_listed_products
from shelfledger.plans.setup import compute_control_totals, open_warehouse
from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    LISTING_FEED,
    PRICES,
    PRODUCT_FEED,
    PRODUCTS,
    REJECTS,
    REVIEW_FEED,
    REVIEWS,
    SELLERS,
    WAREHOUSE_TABLES,
    Feed,
    TableSpec,
)
from shelfledger.session import run_concurrently, create_small_dataframe
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import get_valid_records, judge_records
from shelfledger.storage.locations import Location
from shelfledger.storage.scratch import materialize
from shelfledger.storage.tables import StagedWrite, drafted_together
from shelfledger.storage.warehouse import FinishedRun, Warehouse

# Runs parsed per batch; each is published separately. This limits the work repeated after a failed backfill.
RUNS_PER_PASS = 7

# Maximum number of selected products considered small enough to broadcast to the parsing tasks.
FEW_PRODUCTS = 500_000

PublishHook = Callable[[dt.date, TableSpec], None]


class LoadInterrupted(RuntimeError):
    """Raised to deliberately abort a load before all tables are published."""


@dataclass(frozen=True)
class StagedRuns:
    """Staged records with validation results for a batch of runs, and each run's selected products (``chosen``)."""

    run_dates: Sequence[dt.date]
    chosen: DataFrame
    entries: DataFrame
    products: DataFrame
    reviews: DataFrame

    def table_batches(self) -> dict[TableSpec, DataFrame]:
        """Return the incoming rows for each table in load order: rejects, dimensions, facts."""
        products = get_valid_records(self.products)
        reviews = get_valid_records(self.reviews)
        return {
            REJECTS: union_all(
                map(star.reject_rows, (self.entries, self.products, self.reviews))
            ),
            PRODUCTS: star.product_rows(products),
            SELLERS: star.seller_rows(products),
            CUSTOMERS: star.customer_rows(reviews),
            DATES: star.build_date_rows(reviews, self.run_dates),
            PRICES: star.build_price_rows(products),
            REVIEWS: star.review_rows(reviews),
        }


def run_daily(
    data: Dataset,
    warehouse: Warehouse,
    run_dates: Collection[dt.date] | None = None,
    *,
    sample_size: int | None = None,
    reload: bool = False,
    after_staging: Callable[[StagedRuns], StagedRuns] = lambda staged: staged,
    before_publish: PublishHook | None = None,
) -> list[FinishedRun]:
    """Load the given runs, oldest first. Defaults to all runs that have listing responses.

    Completed runs and tables are skipped, so a failed job can simply be restarted. ``reload`` reprocesses
    completed runs to pick up late-arriving responses. ``sample_size`` limits the number of listed products loaded
    per run; a sampled run does not count as complete for a larger sample or a full load.

    ``after_staging`` receives the parsed records and returns those to load. ``before_publish`` is called for each
    written table and may raise to abort the job.
    """
    warehouse.create_missing_tables()
    run_dates = (
        data.run_dates(LISTING_FEED) if run_dates is None else sorted(set(run_dates))
    )
    pending = [
        run_date
        for run_date in run_dates
        if reload or not warehouse.runs.covers(run_date, sample_size)
    ]
    labels = {
        run_date: _make_load_label(warehouse, run_date, sample_size)
        for run_date in pending
    }
    for runs in _batch_pending_runs(warehouse, labels):
        with warehouse.staging_folder() as staging:
            batches = after_staging(
                stage_runs(data, staging, runs, sample_size)
            ).table_batches()
            _load_runs(
                warehouse,
                staging,
                batches,
                {run: labels[run] for run in runs},
                sample_size,
                before_publish,
            )
    return [warehouse.runs.last_load(run_date) for run_date in run_dates]


def batch_run_dates(run_dates: Sequence[dt.date]) -> Iterator[Sequence[dt.date]]:
    """Split run dates into consecutive batches of at most ``RUNS_PER_PASS``."""
    return (
        run_dates[start : start + RUNS_PER_PASS]
        for start in range(0, len(run_dates), RUNS_PER_PASS)
    )


def read_product_responses(
    data: Dataset,
    feed: Feed,
    products: DataFrame,
    run_dates: Collection[dt.date],
    staging: Location,
    product_count: int | None = None,
) -> DataFrame:
    """Read the raw responses that match ``products`` on run and requested product.

    A full load needs nearly all responses, so it anti-joins against the much smaller set of excluded products.
    """
    join_key = PRODUCT_FEED.collection
    responses = data.responses_to_parse(feed, run_dates)
    selected_count = products.count() if product_count is None else product_count
    if selected_count > FEW_PRODUCTS:
        excluded = find_new_rows(
            data.responses(feed, run_dates).select(join_key),
            products.hint("merge"),
            join_key,
        )
        excluded = (staging / f"unchosen_{feed.name}").write_table(excluded)
        if excluded.count() < selected_count:
            return find_new_rows(responses.dropna(subset=join_key), excluded, join_key)
    return lookup(responses, products, join_key, "left_semi")


def stage_runs(
    data: Dataset,
    staging: Location,
    runs: Sequence[dt.date],
    sample_size: int | None = None,
) -> StagedRuns:
    """Parse each feed once into ``staging``, so each table load reads only the columns it needs."""

    def stage_feed(feed: Feed, responses: DataFrame) -> DataFrame:
        return (staging / feed.name).write_table(
            star.prepare_for_load(judge_records(responses, feed), feed)
        )

    def stage_selected(feed: Feed) -> DataFrame:
        return stage_feed(
            feed,
            read_product_responses(data, feed, selected, runs, staging, selected_count),
        )

    entries = stage_feed(LISTING_FEED, data.responses_to_parse(LISTING_FEED, runs))
    selected = (staging / "chosen").write_table(
        select_listed_products(get_valid_records(entries), sample_size)
    )
    selected_count = selected.count()
    products, reviews = run_concurrently(
        data.spark,
        *(partial(stage_selected, feed) for feed in (PRODUCT_FEED, REVIEW_FEED)),
    )
    return StagedRuns(runs, selected, entries, products, reviews)


def _make_load_label(
    warehouse: Warehouse, run_date: dt.date, sample_size: int | None
) -> str:
    """Build the label for the table versions a load publishes. It is stable across restarts of the same load."""
    scope = "all" if sample_size is None else sample_size
    return f"run {run_date}, load {warehouse.runs.times_loaded(run_date) + 1}, {scope} products"


def _get_published_versions(warehouse: Warehouse, label: str) -> dict[str, int]:
    """Return the versions already published by an interrupted load, keyed by table name."""
    last_loads = {table.spec.name: table.last_load() for table in warehouse.tables}
    return {
        name: version.number
        for name, version in last_loads.items()
        if version.label == label
    }


def _batch_pending_runs(
    warehouse: Warehouse, labels: dict[dt.date, str]
) -> list[Sequence[dt.date]]:
    """Split pending runs into load batches. A partially published run is resumed first, in its own batch."""
    runs = list(labels)
    if runs and _get_published_versions(warehouse, labels[runs[0]]):
        return [runs[:1], *batch_run_dates(runs[1:])]
    return list(batch_run_dates(runs))


def _is_large_initial_load(staged_write: StagedWrite) -> bool:
    """Return whether this is the table's first load and is at least as large in bytes as its initial data."""
    version = staged_write.table.version()
    spark = staged_write.table.spark
    return version.number == 0 and staged_write.folder.size() >= sum(
        Location(spark, path).size() for path in version.folders
    )


def _load_runs(
    warehouse: Warehouse,
    staging: Location,
    batches: dict[TableSpec, DataFrame],
    labels: dict[dt.date, str],
    sample_size: int | None,
    before_publish: PublishHook | None,
) -> None:
    """Stage writes to the pending tables concurrently, audit them, then publish and record each run in order."""
    runs = list(labels)
    published_versions = _get_published_versions(warehouse, labels[runs[0]])
    specs = [spec for spec in batches if spec.name not in published_versions]
    if DATES in specs:
        # Materialize these few rows: they require a full scan of the reviews, and both the write and audit use them.
        batches = batches | {DATES: (staging / "dates").write_table(batches[DATES])}

    def stage_table(spec: TableSpec) -> AbstractContextManager[StagedWrite]:
        if spec == PRICES:
            return warehouse.prices.draft_replace_days(batches[spec], runs)
        if spec == DATES:
            return warehouse.dates.draft_insert_absent(batches[spec], runs)
        return warehouse.table(spec).draft_upsert(batches[spec], runs)

    with drafted_together(
        warehouse.spark, [stage_table(spec) for spec in specs]
    ) as writes:
        staged_writes = dict(zip(specs, writes, strict=True))
        # Audit dates from the input batch, because their staged write omits dates that are already stored.
        audit_inputs = {
            spec: batches[spec] if spec == DATES else staged_write.read_written()
            for spec, staged_write in staged_writes.items()
            if spec in WAREHOUSE_TABLES
        }
        large_initial_loads = [
            spec
            for spec in audit_inputs
            if spec.key and _is_large_initial_load(staged_writes[spec])
        ]
        audits = (
            audit_runs(warehouse, audit_inputs, runs, large_initial_loads)
            if audit_inputs
            else {}
        )
        for run in runs:
            versions = dict(published_versions)
            for spec, staged_write in staged_writes.items():
                if before_publish:
                    before_publish(run, spec)
                audit = audits.get((run, spec.name))
                metrics = (audit.growth._asdict(), audit.sizes) if audit else ()
                versions[spec.name] = staged_write.publish_next(
                    labels[run], *metrics
                ).number
            warehouse.runs.record(FinishedRun(run, versions, sample_size))


def summarise_runs(warehouse: Warehouse, runs: list[FinishedRun]) -> DataFrame:
    """Return the incoming key count and the row counts before and after loading, per run and table."""
    rows = [
        (
            run.run_date,
            spec.name,
            *LoadCounts(
                **warehouse.table(spec).version(run.versions[spec.name]).counts
            ),
        )
        for run in runs
        for spec in WAREHOUSE_TABLES
    ]
    schema = "run_date date, table_name string, batch_rows bigint, rows_before bigint, rows_after bigint"
    return create_small_dataframe(warehouse.spark, rows, schema)


def daily_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Collection[dt.date] | None = None,
) -> DataFrame:
    """Load every listed product with its reviews, and report each table's growth per run."""
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(data, warehouse_dir)
    return summarise_runs(warehouse, run_daily(data, warehouse, run_dates))


def daily_sampled_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Collection[dt.date] | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Load a sample of each run's listed products with their reviews, and return a summary per sampled product."""
    data = Dataset(spark, data_dir)
    unreported_runs = set(
        data.run_dates(LISTING_FEED) if run_dates is None else run_dates
    )
    warehouse = open_warehouse(data, warehouse_dir)
    reports = []

    def append_report(staged: StagedRuns) -> StagedRuns:
        reports.append(materialize(_build_sample_report(staged)))
        unreported_runs.difference_update(staged.run_dates)
        return staged

    run_daily(
        data,
        warehouse,
        sorted(unreported_runs),
        sample_size=sample_size,
        after_staging=append_report,
    )
    if unreported_runs or not reports:
        with warehouse.staging_folder() as staging:
            append_report(
                stage_runs(data, staging, sorted(unreported_runs), sample_size)
            )
    return union_all(reports)


def _build_sample_report(staged: StagedRuns) -> DataFrame:
    key = ["run_date", "product_id"]
    products, reviews = (
        get_valid_records(df).withColumn("product_id", col("requested_id"))
        for df in (staged.products, staged.reviews)
    )
    details = latest_per_key(products, key, ["fetch_id"]).select(
        *key, "name", "price", "seller_id"
    )
    counts = reviews.groupBy(key).agg(
        count_distinct("review_id").alias("reviews"),
        count_distinct("author_id").alias("customers"),
    )
    report = (
        staged.chosen.withColumnRenamed("rank", "sample_rank")
        .join(details, key, "left")
        .join(counts, key, "left")
    )
    return report.fillna({"reviews": 0, "customers": 0})


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between the last run's dimensions and facts, restart, and return the control totals.

    The totals match those of an uninterrupted load. The restart relies only on state persisted by the failed attempt.
    """
    data = Dataset(spark, data_dir)
    warehouse = open_warehouse(data, warehouse_dir)
    run_dates = data.run_dates(LISTING_FEED)

    def interrupt_before_last_prices(run_date: dt.date, spec: TableSpec) -> None:
        if run_date == run_dates[-1] and spec == PRICES:
            raise LoadInterrupted(
                f"stopped before publishing {spec.name} for {run_date}"
            )

    with suppress(LoadInterrupted):
        run_daily(
            data, warehouse, run_dates, before_publish=interrupt_before_last_prices
        )
    restarted = Warehouse(spark, warehouse.root.uri)
    run_daily(data, restarted, run_dates)
    recorded_sizes = {
        spec: restarted.table(spec).version().sizes for spec in WAREHOUSE_TABLES
    }
    expected_rows = {
        spec: sum(sizes.values()) for spec, sizes in recorded_sizes.items() if sizes
    }
    return compute_control_totals(
        {spec: restarted.table(spec).read() for spec in WAREHOUSE_TABLES}, expected_rows
    )
