-- Null and repeated keys in the stored tables.
WITH keys(table_name, key_value, date_id) AS (
    SELECT 'fact_daily_products_prices', product_id, date_id FROM stored_prices
    UNION ALL SELECT 'dim_products', product_id, NULL FROM stored_products
    UNION ALL SELECT 'dim_sellers', seller_id, NULL FROM stored_sellers
    UNION ALL SELECT 'dim_customers', customer_id, NULL FROM stored_customers
    UNION ALL SELECT 'dim_date', date_id, NULL FROM stored_dates
    UNION ALL SELECT 'fact_reviews', review_id, NULL FROM stored_reviews
)
SELECT
    table_name,
    key_value,
    date_id,
    CASE
        WHEN key_value IS NULL OR table_name = 'fact_daily_products_prices' AND date_id IS NULL THEN 'null_key'
        WHEN count(*) > 1 THEN 'repeated'
    END AS violation,
    count(*) AS table_rows
FROM keys
GROUP BY table_name, key_value, date_id
HAVING violation IS NOT NULL
