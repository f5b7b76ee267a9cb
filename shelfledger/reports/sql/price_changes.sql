-- Changes of the day price, and how long the price before had held.
WITH steps AS (
    SELECT
        product_id, date, price,
        lag(date) OVER days AS previous_date, lag(price) OVER days AS previous_price, min(date) OVER days AS first_date
    FROM product_days
    WHERE price IS NOT NULL
    WINDOW days AS (PARTITION BY product_id ORDER BY date)
)
SELECT
    product_id, date, price, previous_date, previous_price, price / previous_price AS price_ratio,
    (date - coalesce(lag(date) OVER (PARTITION BY product_id ORDER BY date), first_date))::INTEGER AS days_held
FROM steps
WHERE price <> previous_price
