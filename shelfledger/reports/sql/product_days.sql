-- Each product's lowest valid price, greatest counter and lowest stock per date.
SELECT
    product_id,
    date,
    min(price) FILTER (price > 0 AND isfinite(price)) AS price,
    max(quantity_sold) AS counter,
    min(stock_qty) AS stock
FROM stored_prices JOIN stored_dates USING (date_id)
WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY product_id, date
