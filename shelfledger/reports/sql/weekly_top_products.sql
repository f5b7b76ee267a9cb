-- The ten best sellers of each category and week.
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, product_id, sum(units)::BIGINT AS units
    FROM daily_sales_estimate
    GROUP BY ALL
)
SELECT
    week_start,
    category_id,
    row_number() OVER (PARTITION BY week_start, category_id ORDER BY units DESC, product_id)::INTEGER AS rank,
    product_id,
    name,
    units,
    units / sum(units) OVER (PARTITION BY week_start, category_id) AS unit_share
FROM weekly LEFT JOIN stored_products USING (product_id)
WHERE units > 0
QUALIFY rank <= 10
