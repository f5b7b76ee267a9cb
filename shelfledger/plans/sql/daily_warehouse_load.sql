-- The keys that each run brings to each table, and the table's size before and after.
WITH brought(table_name, run_date, id) AS (
    SELECT 'dim_products', run_date, product_id FROM listed_product_documents
    UNION SELECT 'fact_daily_products_prices', run_date, product_id FROM listed_product_documents
    UNION SELECT 'dim_sellers', run_date, seller_id FROM listed_product_documents
    UNION SELECT 'dim_customers', run_date, author_id FROM listed_product_reviews
    UNION SELECT 'fact_reviews', run_date, review_id FROM listed_product_reviews
    UNION SELECT 'dim_date', run_date, date_id FROM listed_product_reviews
    UNION SELECT 'dim_date', run_date, date_id FROM daily_runs
),
stored(table_name, id) AS (
    SELECT 'dim_products', product_id FROM stored_products
    UNION ALL SELECT 'fact_daily_products_prices', NULL FROM stored_prices
    UNION ALL SELECT 'dim_sellers', seller_id FROM stored_sellers
    UNION ALL SELECT 'dim_customers', customer_id FROM stored_customers
    UNION ALL SELECT 'fact_reviews', review_id FROM stored_reviews
    UNION ALL SELECT 'dim_date', date_id FROM stored_dates
),
first_seen AS (
    SELECT table_name, id, min(run_date) AS run_date FROM brought ANTI JOIN stored USING (table_name, id) GROUP BY ALL
),
loads AS (
    SELECT *, unnest([
        'dim_products', 'dim_sellers', 'dim_customers', 'dim_date', 'fact_daily_products_prices', 'fact_reviews'
    ]) AS table_name
    FROM daily_runs
),
growth AS (
    SELECT
        run_date,
        table_name,
        (SELECT count(*) FROM stored WHERE table_name = loads.table_name) AS stored_rows,
        (SELECT count(id) FROM brought WHERE table_name = loads.table_name AND run_date = loads.run_date) AS batch_rows,
        (SELECT count(id) FROM first_seen WHERE table_name = loads.table_name AND run_date = loads.run_date) AS added,
        (SELECT count(*) FROM stored_prices WHERE date_id = loads.date_id) AS replaced
    FROM loads
),
sizes AS (
    SELECT *, stored_rows + sum(change) OVER (PARTITION BY table_name ORDER BY run_date) AS size
    FROM (SELECT *, if(table_name = 'fact_daily_products_prices', batch_rows - replaced, added) AS change FROM growth)
)
SELECT run_date, table_name, batch_rows, (size - change)::BIGINT AS rows_before, size::BIGINT AS rows_after FROM sizes
