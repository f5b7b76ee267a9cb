-- Price and stock per brand and weekday.
WITH readings AS (
    SELECT DISTINCT *, CASE WHEN price > 0 AND isfinite(price) THEN price END AS valid
    FROM stored_prices
    WHERE product_id IS NOT NULL
)
SELECT
    brand_name, weekday, count(*) AS readings, count(DISTINCT product_id) AS products,
    min(valid) AS min_price, avg(valid) AS avg_price, max(valid) AS max_price,
    avg(if(stock_qty < 0, 0, stock_qty)) AS avg_stock
FROM readings LEFT JOIN stored_products USING (product_id) LEFT JOIN stored_dates USING (date_id)
GROUP BY ALL
