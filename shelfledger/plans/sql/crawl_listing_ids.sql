-- The products on the announced pages of each listing and run.
SELECT
    entry.run_date,
    entry.requested_id AS listing_id,
    id AS product_id,
    count(*) AS times_listed,
    min(entry.page) AS first_page,
    first(position ORDER BY entry.page, position) AS first_position
FROM judged_records AS entry
SEMI JOIN latest_good_pages USING (feed, fetch_id)
JOIN latest_good_pages AS opening USING (feed, run_date, requested_id)
WHERE feed = 'listing' AND id IS NOT NULL AND opening.page = 1 AND entry.page BETWEEN 1 AND opening.last_page
GROUP BY ALL
