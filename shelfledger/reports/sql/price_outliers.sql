-- Readings that are not positive or far from the product's median.
WITH readings AS (
    SELECT product_id, date_id, price, count(*) AS source_rows
    FROM stored_prices
    WHERE product_id IS NOT NULL AND date_id IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT
    product_id, date_id, price, median_price,
    CASE
        WHEN price <= 0 THEN 'not_positive'
        WHEN 3 * price < median_price THEN 'too_low'
        WHEN price > 3 * median_price THEN 'too_high'
    END AS reason,
    source_rows
FROM readings
JOIN (SELECT product_id, median(price) AS median_price FROM readings WHERE price > 0 GROUP BY ALL) USING (product_id)
WHERE reason IS NOT NULL
