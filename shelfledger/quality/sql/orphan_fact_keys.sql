-- Ids in the facts that their dimension lacks.
WITH facts AS (
    SELECT 'fact_reviews' AS fact_table, customer_id, product_id, seller_id, date_id, date_id AS day FROM stored_reviews
    UNION ALL
    SELECT 'fact_daily_products_prices', NULL, product_id, seller_id, date_id, date_id FROM stored_prices
),
orphans(fact_table, column_name, missing_id, day) AS (
    SELECT fact_table, 'customer_id', customer_id, day FROM facts ANTI JOIN stored_customers USING (customer_id)
    UNION ALL SELECT fact_table, 'product_id', product_id, day FROM facts ANTI JOIN stored_products USING (product_id)
    UNION ALL SELECT fact_table, 'seller_id', seller_id, day FROM facts ANTI JOIN stored_sellers USING (seller_id)
    UNION ALL SELECT fact_table, 'date_id', date_id, day FROM facts ANTI JOIN stored_dates USING (date_id)
)
SELECT fact_table, column_name, missing_id, count(*) AS fact_rows, min(day) AS first_date_id, max(day) AS last_date_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
