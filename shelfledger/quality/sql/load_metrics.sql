-- Counts of rows, responses and records per run and feed.
SELECT
    run_date, feed, rows_landed, responses, late_responses, failed_responses,
    coalesce(delivered, 0) AS records, coalesce(bad, 0) AS rejected_records, coalesce(ids, 0) AS distinct_ids
FROM (SELECT run_date, feed, count(*) AS rows_landed FROM landed_rows GROUP BY ALL)
JOIN (
    SELECT
        run_date, feed, count(*) AS responses,
        count(*) FILTER (landed_at::DATE > run_date) AS late_responses, count(reason) AS failed_responses
    FROM judged_responses
    GROUP BY run_date, feed
) USING (run_date, feed)
LEFT JOIN (
    SELECT run_date, feed, count(*) AS delivered, count(reason) AS bad, count(DISTINCT id) AS ids
    FROM judged_records
    GROUP BY ALL
) USING (run_date, feed)
