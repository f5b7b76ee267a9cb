-- Rejected responses and records.
SELECT feed, fetch_id, 0 AS position, run_date, reason FROM judged_responses WHERE reason IS NOT NULL
UNION ALL
SELECT feed, fetch_id, position, run_date, reason FROM judged_records WHERE reason IS NOT NULL
