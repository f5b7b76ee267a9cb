-- Ten listed products per run, and what the run found for them.
WITH drawn AS (
    SELECT
        run_date,
        product_id AS requested_id,
        row_number() OVER (PARTITION BY run_date ORDER BY md5(product_id || ':' || run_date), product_id) AS place
    FROM (SELECT DISTINCT run_date, product_id FROM good_entries)
    QUALIFY place <= 10
),
details AS (SELECT * FROM good_products QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, requested_id)),
counts AS (
    SELECT run_date, requested_id, count(DISTINCT review_id) AS reviews, count(DISTINCT author_id) AS customers
    FROM good_reviews
    GROUP BY ALL
)
SELECT
    run_date, requested_id AS product_id, place::INTEGER AS sample_rank, name, price, seller_id,
    coalesce(reviews, 0) AS reviews, coalesce(customers, 0) AS customers
FROM drawn LEFT JOIN details USING (run_date, requested_id) LEFT JOIN counts USING (run_date, requested_id)
