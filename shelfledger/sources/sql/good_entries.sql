-- Usable entries of listing pages.
SELECT run_date, landed_at, requested_id AS listing_id, page, position, id AS product_id
FROM judged_records
WHERE feed = 'listing' AND reason IS NULL
