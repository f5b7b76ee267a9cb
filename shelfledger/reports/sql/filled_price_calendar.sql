-- A price for every day between a product's first and last reading.
WITH priced AS (SELECT product_id, date AS read_on, price FROM product_days WHERE price IS NOT NULL),
calendar AS (
    SELECT product_id, unnest(generate_series(min(read_on), max(read_on), INTERVAL 1 DAY))::DATE AS date
    FROM priced
    GROUP BY product_id
)
SELECT
    calendar.product_id, date, price, (date - read_on)::INTEGER AS age_days,
    avg(price) OVER (PARTITION BY calendar.product_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING) AS avg_price_7d
FROM calendar ASOF JOIN priced ON calendar.product_id = priced.product_id AND date >= read_on
