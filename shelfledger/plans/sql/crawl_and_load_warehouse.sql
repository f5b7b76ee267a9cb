-- What becomes of each product that a walk of the listings finds.
WITH found AS (SELECT DISTINCT run_date, product_id AS requested_id FROM crawl_listing_ids),
details AS (
    SELECT * FROM good_products SEMI JOIN found USING (run_date, requested_id)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, requested_id)
),
names AS (
    SELECT DISTINCT ON (product_id) product_id, name FROM (FROM details UNION ALL BY NAME FROM stored_products)
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC
),
prices AS (SELECT * FROM details QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, product_id)),
gathered AS (
    SELECT review.*
    FROM good_reviews AS review
    JOIN complete_review_crawls USING (run_date, requested_id)
    SEMI JOIN found USING (run_date, requested_id)
    WHERE page BETWEEN 1 AND last_page AND fetch_id IN (SELECT fetch_id FROM latest_good_pages WHERE feed = 'review')
),
facts AS (
    SELECT DISTINCT ON (review_id) product_id FROM (FROM gathered UNION ALL BY NAME FROM stored_reviews)
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC, position DESC
),
recorded AS (SELECT DISTINCT feed, run_date, requested_id FROM judged_responses WHERE feed = 'product' OR page = 1)
SELECT
    found.run_date,
    found.requested_id AS product_id,
    CASE
        WHEN (found.run_date, found.requested_id) IN (SELECT (run_date, requested_id) FROM details) THEN 'ok'
        WHEN ('product', found.run_date, found.requested_id) IN (SELECT (feed, run_date, requested_id) FROM recorded)
        THEN 'failed'
        ELSE 'unrecorded'
    END AS detail_outcome,
    CASE
        WHEN (found.run_date, found.requested_id) IN (SELECT (run_date, requested_id) FROM complete_review_crawls)
        THEN 'ok'
        WHEN ('review', found.run_date, found.requested_id) IN (SELECT (feed, run_date, requested_id) FROM recorded)
        THEN 'failed'
        ELSE 'unrecorded'
    END AS review_outcome,
    names.name, prices.price, prices.seller_id,
    (SELECT count(*) FROM facts WHERE facts.product_id = found.requested_id) AS reviews
FROM found
LEFT JOIN names ON names.product_id = found.requested_id
LEFT JOIN prices ON prices.product_id = found.requested_id AND prices.run_date = found.run_date
