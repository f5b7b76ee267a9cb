-- Each product's rank in a listing beside its rank in the listing's previous run.
WITH ranks AS (
    SELECT
        listing_id, run_date, product_id, min((page::BIGINT - 1) * 40 + position) AS rank,
        dense_rank() OVER (PARTITION BY listing_id ORDER BY run_date) AS run
    FROM good_entries
    GROUP BY listing_id, run_date, product_id
)
SELECT
    listing_id, run_date, product_id, rank, previous_rank,
    CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN rank IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][2 + sign(rank - previous_rank)]
    END AS movement
FROM (SELECT listing_id, run, product_id, rank FROM ranks)
FULL JOIN (SELECT listing_id, run + 1 AS run, product_id, rank AS previous_rank FROM ranks)
    USING (listing_id, run, product_id)
JOIN (SELECT DISTINCT listing_id, run, run_date FROM ranks WHERE run > 1) USING (listing_id, run)
