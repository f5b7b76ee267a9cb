-- How completely each day of the price history was loaded.
WITH loaded AS (
    SELECT try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date, product_id
    FROM stored_prices
    WHERE product_id IS NOT NULL AND date_id BETWEEN 10000101 AND 99991231
),
days AS (
    SELECT date, count(product_id) AS readings, count(DISTINCT product_id) AS products
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM loaded)
    LEFT JOIN loaded USING (date)
    GROUP BY date
)
SELECT
    *,
    max(nullif(products, 0)) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_products,
    CASE
        WHEN readings = 0 THEN 'missing'
        WHEN products < 0.75 * usual_products THEN 'incomplete'
        WHEN readings >= 1.5 * products THEN 'doubled'
        ELSE 'ok'
    END AS state
FROM days
