-- Fetches at least ten percent cheaper than the product's fetch before.
SELECT
    fetch_id, product_id, run_date, price,
    lag(price) OVER fetches AS previous_price, lag(run_date) OVER fetches AS previous_run_date
FROM good_products
WHERE price > 0
WINDOW fetches AS (PARTITION BY product_id ORDER BY run_date, fetch_id)
QUALIFY 10 * price <= 9 * previous_price
