-- Ratings per product over the latest copy of each review.
SELECT
    product_id,
    count(*) AS reviews,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_reviews,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    coalesce(sum(thank_count), 0)::BIGINT AS thanks
FROM latest_reviews
WHERE product_id IS NOT NULL
GROUP BY ALL
