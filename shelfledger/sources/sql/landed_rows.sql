-- The rows of all three feeds, repeated deliveries included.
SELECT 'listing' AS feed, fetch_id, run_date, landed_at, listing_id AS requested_id, page, status_code, body
FROM listing_responses
UNION ALL
SELECT 'product', fetch_id, run_date, landed_at, product_id, NULL, status_code, body FROM product_responses
UNION ALL
SELECT 'review', fetch_id, run_date, landed_at, product_id, page, status_code, body FROM review_responses
