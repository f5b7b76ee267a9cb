-- Reviewing activity by the month in which accounts were opened.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', created_time)::DATE AS cohort_month FROM stored_customers)
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS reviews,
    count(DISTINCT customer_id) / cohort_size AS active_share
FROM dated_reviews JOIN members USING (customer_id)
WHERE date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
