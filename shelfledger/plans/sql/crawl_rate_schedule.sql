-- Batches of ten found products, five seconds apart: first for the details, then for the reviews.
WITH ordered AS (
    SELECT
        run_date, product_id,
        row_number() OVER (PARTITION BY run_date ORDER BY min((listing_id, first_page, first_position))) - 1 AS earlier,
        (count(*) OVER (PARTITION BY run_date) + 9) // 10 AS batches
    FROM crawl_listing_ids
    GROUP BY run_date, product_id
)
SELECT
    run_date, feed, product_id,
    turn * batches + earlier // 10 + 1 AS batch,
    (earlier % 10 + 1)::INTEGER AS slot,
    run_date + TIME '00:30' + to_seconds(5 * (batch - 1)) AS not_before
FROM ordered, (VALUES ('product', 0), ('review', 1)) AS feeds(feed, turn)
