-- Delivered reviews per local day in three time zones.
WITH days AS (
    SELECT zone, created_at::DATE AS utc_day, timezone(zone, timezone('UTC', created_at))::DATE AS day
    FROM (SELECT created_at, unnest(['UTC', 'Asia/Ho_Chi_Minh', 'America/New_York']) AS zone FROM latest_reviews)
    WHERE created_at IS NOT NULL
)
SELECT
    zone, strftime(day, '%Y%m%d')::BIGINT AS date_id, isodow(day) >= 6 AS is_weekend,
    count(*) AS reviews, count(*) FILTER (day <> utc_day) AS shifted_reviews
FROM days
GROUP BY zone, day
