-- The good reviews of the products whose announced pages are all good.
WITH complete AS (
    SELECT counted.fetch_id
    FROM latest_good_pages AS counted JOIN latest_good_pages AS opening USING (feed, run_date, requested_id)
    WHERE feed = 'review' AND opening.page = 1 AND counted.page BETWEEN 1 AND opening.last_page
    QUALIFY count(*) OVER (PARTITION BY run_date, requested_id) = opening.last_page
)
SELECT run_date, requested_id AS product_id, page, position, review_id, rating, thank_count
FROM good_reviews JOIN complete USING (fetch_id)
