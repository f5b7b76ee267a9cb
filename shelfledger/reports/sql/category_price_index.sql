-- A chained index of geometric mean price ratios per category.
WITH priced AS (
    SELECT category_id, reading.* FROM day_prices AS reading JOIN stored_products USING (product_id)
),
days AS (
    SELECT category_id, date_id, lag(date_id) OVER (PARTITION BY category_id ORDER BY date_id) AS day_before
    FROM priced
    GROUP BY category_id, date_id
),
links AS (
    SELECT
        today.category_id, today.date_id, count(*) AS products, count(earlier.price) AS matched_products,
        coalesce(geomean(today.price / earlier.price), 1) AS daily_ratio
    FROM priced AS today
    JOIN days USING (category_id, date_id)
    LEFT JOIN day_prices AS earlier ON earlier.product_id = today.product_id AND earlier.date_id = day_before
    GROUP BY ALL
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY category_id ORDER BY date_id) AS price_index FROM links
