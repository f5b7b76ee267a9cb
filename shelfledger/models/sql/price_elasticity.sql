-- The slope of demeaned log units on demeaned log price per category.
WITH observations AS (
    SELECT product_id, today.price, ln(today.price) AS x, ln(1 + today.counter - yesterday.counter) AS y
    FROM product_days AS today JOIN product_days AS yesterday USING (product_id)
    WHERE yesterday.date = today.date - 1 AND today.price IS NOT NULL AND today.counter >= yesterday.counter
),
centred AS (
    SELECT product_id, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM observations
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT price) OVER own >= 2
)
SELECT
    category_id,
    count(DISTINCT product_id) AS products,
    count(*) AS observations,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred JOIN stored_products USING (product_id)
WHERE category_id IS NOT NULL
GROUP BY ALL
