-- Product bodies and page elements of the responses that are not rejected whole.
SELECT
    feed, fetch_id, run_date, landed_at, requested_id, page,
    (CASE WHEN feed = 'product' THEN 0 ELSE 1 END * generate_subscripts(records, 1))::INTEGER AS position,
    unnest(records) AS record
FROM (
    SELECT *, CASE WHEN feed = 'product' THEN [document] ELSE json_extract(document, '$.data[*]') END AS records
    FROM judged_responses
    WHERE reason IS NULL
)
