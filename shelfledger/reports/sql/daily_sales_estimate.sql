-- Units and revenue from the rise of the sales counter.
SELECT
    product_id,
    date,
    days_covered,
    rise < 0 AS counter_fell,
    if(rise < 0, NULL, rise) AS units,
    units * price AS revenue
FROM (
    SELECT *, (date - lag(date) OVER days)::INTEGER AS days_covered, counter - lag(counter) OVER days AS rise
    FROM product_days
    WHERE counter IS NOT NULL
    WINDOW days AS (PARTITION BY product_id ORDER BY date)
)
WHERE rise IS NOT NULL
