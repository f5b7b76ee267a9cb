"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfledger.models import (
    categories,
    demand,
    matching,
    ratings,
    recommendations,
    segments,
    suspicion,
)
from shelfledger.plans import (
    backfill,
    collection,
    crawl,
    crawled_load,
    daily,
    database_loads,
    export,
    history,
    parsing,
    setup,
    table_loads,
    threads,
)
from shelfledger.quality import (
    coverage,
    document_shapes,
    keys,
    recovery,
    rejects,
    vanished,
)
from shelfledger.reports import (
    listings,
    networks,
    prices,
    reviews,
    sales,
    sellers,
    sketches,
)
from shelfledger.sources import landing
from shelfledger.streaming import alerts, live_ratings, loads, monitors

_JOBS = (
    daily.daily_warehouse_load,
    daily.daily_sampled_load,
    daily.resume_interrupted_load,
    backfill.backfill_missed_runs,
    table_loads.load_product_dimension,
    table_loads.load_seller_dimension,
    table_loads.load_customer_dimension,
    table_loads.load_date_dimension,
    table_loads.load_price_fact,
    table_loads.load_review_fact,
    threads.load_review_threads,
    table_loads.upsert_partial_columns,
    table_loads.versioned_customer_snapshots,
    setup.create_warehouse_tables,
    database_loads.database_category_report,
    database_loads.database_staged_upsert,
    database_loads.database_price_append,
    database_loads.database_insert_absent_dates,
    history.compact_price_history,
    history.review_change_feed,
    history.product_version_history,
    export.export_product_documents,
    collection.crawl_listing_ids,
    collection.lookup_product_details,
    collection.collect_product_reviews,
    collection.sample_listed_products,
    collection.review_pages_to_refetch,
    crawl.paced_shop_crawl,
    crawled_load.crawl_and_load_warehouse,
    collection.crawl_rate_schedule,
    parsing.parse_product_documents,
    parsing.parse_review_documents,
    landing.ingest_landed_page_files,
    loads.stream_product_load,
    loads.stream_review_load,
    live_ratings.stream_product_ratings,
    alerts.stream_price_drop_alerts,
    monitors.stream_fetch_health,
    monitors.stream_overdue_details,
    rejects.quarantine_bad_records,
    recovery.recover_quarantined_products,
    rejects.load_metrics,
    rejects.fetch_retry_outcomes,
    document_shapes.infer_document_schema,
    document_shapes.schema_drift_report,
    keys.batch_key_violations,
    keys.primary_key_violations,
    keys.orphan_fact_keys,
    vanished.vanished_reviews,
    coverage.price_day_coverage,
    reviews.review_days_by_zone,
    reviews.product_rating_summary,
    reviews.monthly_rating_trend,
    reviews.price_at_review,
    reviews.reviewer_cohorts,
    reviews.region_category_ratings,
    reviews.review_bursts,
    prices.brand_weekday_prices,
    prices.catalog_as_of_date,
    prices.price_changes,
    prices.filled_price_calendar,
    prices.misleading_price_cuts,
    prices.discount_rollup,
    prices.category_price_index,
    prices.same_product_offers,
    prices.price_outliers,
    sales.daily_sales_estimate,
    sales.weekly_top_products,
    sales.stockout_spells,
    sellers.seller_takeovers,
    sellers.seller_scorecard,
    sellers.seller_quarter_ratings,
    listings.listing_movements,
    networks.co_reviewed_products,
    networks.reviewer_rings,
    networks.product_influence_rank,
    sketches.approx_distinct_reviewers,
    sketches.approx_price_quantiles,
    sketches.approx_most_reviewed_products,
    ratings.bias_adjusted_ratings,
    ratings.predict_review_ratings,
    recommendations.recommend_products,
    categories.classify_product_category,
    demand.price_elasticity,
    demand.forecast_units_sold,
    demand.predict_stockouts,
    segments.segment_reviewers,
    suspicion.score_suspicious_reviews,
    matching.match_similar_products,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
