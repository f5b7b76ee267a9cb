-- The good response with the greatest fetch for each requested page.
SELECT feed, fetch_id, run_date, requested_id, page, last_page
FROM judged_responses
WHERE feed <> 'product' AND reason IS NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed, run_date, requested_id, page)
