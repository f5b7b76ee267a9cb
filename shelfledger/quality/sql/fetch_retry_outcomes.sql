-- Requests whose first attempt failed, and what became of them.
WITH attempts AS (
    SELECT response.*, coalesce(response.reason, record.reason) AS failure
    FROM judged_responses AS response
    LEFT JOIN judged_records AS record
        ON response.feed = 'product' AND record.feed = 'product' AND record.fetch_id = response.fetch_id
),
requests AS (
    SELECT *, count(*) OVER request AS attempts, bool_or(failure IS NULL) OVER request AS is_recovered
    FROM attempts
    WINDOW request AS (PARTITION BY feed, run_date, requested_id, page)
    QUALIFY fetch_id = min(fetch_id) OVER request
)
SELECT
    feed,
    failure AS reason,
    status_code,
    count(*) AS requests,
    count(*) FILTER (attempts > 1) AS retried,
    count(*) FILTER (is_recovered) AS recovered,
    sum(attempts - 1)::BIGINT AS retries
FROM requests
WHERE failure IS NOT NULL
GROUP BY feed, failure, status_code
