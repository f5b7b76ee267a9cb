-- Each product as loading in order leaves it, with its source run and the extent of its price history.
SELECT product_id, name, price, brand_name, source_run_date, coalesce(price_rows, 0) AS price_rows, last_date_id
FROM load_product_dimension
LEFT JOIN (SELECT product_id, run_date AS source_run_date FROM latest_products) USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS price_rows, max(date_id) AS last_date_id FROM load_price_fact GROUP BY ALL)
    USING (product_id)
