-- Star counts, mean, median and most thanked review per product.
SELECT
    product_id,
    count(review_id) AS reviews,
    count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5,
    count(review_id) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS unrated,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    median(rating::DOUBLE) FILTER (rating BETWEEN 1 AND 5) AS median_rating,
    first(review_id ORDER BY coalesce(thank_count, 0) DESC, review_id) AS top_review_id
FROM stored_products FULL JOIN stored_reviews USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
