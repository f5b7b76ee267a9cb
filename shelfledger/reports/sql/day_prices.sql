-- Each product's lowest valid price per date id.
SELECT product_id, date_id, min(price) AS price
FROM stored_prices
WHERE product_id IS NOT NULL AND date_id IS NOT NULL AND price > 0 AND isfinite(price)
GROUP BY ALL
