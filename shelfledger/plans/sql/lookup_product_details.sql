-- The outcome of fetching each listed product.
WITH listed AS (SELECT DISTINCT run_date, product_id AS requested_id FROM good_entries),
asked AS (SELECT run_date, requested_id, count(*) AS sent FROM judged_responses WHERE feed = 'product' GROUP BY ALL),
found AS (SELECT * FROM good_products QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, requested_id))
SELECT
    run_date,
    requested_id AS product_id,
    coalesce(sent, 0) AS attempts,
    CASE
        WHEN found.product_id = requested_id THEN 'ok'
        WHEN found.product_id <> requested_id THEN 'redirected'
        WHEN sent > 0 THEN 'failed'
        ELSE 'not_fetched'
    END AS outcome,
    found.product_id AS document_id,
    name,
    price
FROM listed LEFT JOIN asked USING (run_date, requested_id) LEFT JOIN found USING (run_date, requested_id)
