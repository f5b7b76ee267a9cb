-- The customer dimension as stored, and after each run.
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date)::INTEGER AS version FROM review_responses GROUP BY run_date
),
copies AS (
    SELECT 0 AS since, 0 AS fetch_id, 0 AS position, * FROM stored_customers
    UNION ALL
    SELECT version, fetch_id, position, author_id, author_name, author_fullname, author_region, author_created_time
    FROM good_reviews JOIN runs USING (run_date)
    WHERE author_id IS NOT NULL
)
SELECT version, customer_id, name, fullname, region, created_time
FROM (SELECT 0 AS version UNION ALL SELECT version FROM runs) JOIN copies ON since <= version
QUALIFY row_number() OVER (PARTITION BY version, customer_id ORDER BY since DESC, fetch_id DESC, position DESC) = 1
