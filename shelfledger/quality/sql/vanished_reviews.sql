-- Stored reviews that were seen neither in their product's last complete crawl nor later.
WITH checks AS (SELECT requested_id AS product_id, max(run_date) AS checked_on FROM complete_review_crawls GROUP BY ALL),
sightings AS (
    SELECT try_cast(record ->> '$.id' AS BIGINT) AS review_id, max(run_date) AS last_seen_on
    FROM delivered_records
    WHERE feed = 'review' AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT review_id, product_id, rating, date_id, checked_on, last_seen_on
FROM stored_reviews JOIN checks USING (product_id) LEFT JOIN sightings USING (review_id)
WHERE date_id < strftime(checked_on, '%Y%m%d')::BIGINT AND (last_seen_on >= checked_on) IS NOT TRUE
