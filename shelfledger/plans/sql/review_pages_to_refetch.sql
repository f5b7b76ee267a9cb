-- Expected review pages without a good response.
WITH sent AS (SELECT * FROM judged_responses WHERE feed = 'review'),
good AS (SELECT * FROM latest_good_pages WHERE feed = 'review'),
expected AS (
    SELECT run_date, requested_id, unnest(generate_series(1, greatest(last_page, 1)))::INTEGER AS page
    FROM (SELECT DISTINCT run_date, requested_id FROM sent)
    LEFT JOIN (SELECT * FROM good WHERE page = 1) USING (run_date, requested_id)
)
SELECT
    run_date, requested_id AS product_id, page,
    count(fetch_id) AS attempts, last(status_code ORDER BY fetch_id) AS last_status
FROM expected
ANTI JOIN good USING (run_date, requested_id, page)
LEFT JOIN sent USING (run_date, requested_id, page)
GROUP BY ALL
