-- Responses and errors per feed in half-hour windows that start every ten minutes.
SELECT
    feed,
    time_bucket(INTERVAL 10 MINUTE, landed_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS responses,
    count(*) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors
FROM (SELECT feed, landed_at, status_code, unnest([0, 10, 20]) AS minutes_back FROM judged_responses)
GROUP BY ALL
