-- Reviews per normalised region and category.
WITH cells AS (
    SELECT
        nullif(trim(regexp_replace(nfc_normalize(lower(region)), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS region,
        category_id, count(*) AS reviews, count(DISTINCT customer_id) AS reviewers, avg(rating) AS avg_rating
    FROM stored_reviews LEFT JOIN stored_customers USING (customer_id) LEFT JOIN stored_products USING (product_id)
    WHERE rating BETWEEN 1 AND 5
    GROUP BY 1, 2
)
SELECT
    *,
    (reviews / sum(reviews) OVER (PARTITION BY region))
        / (sum(reviews) OVER (PARTITION BY category_id) / sum(reviews) OVER ()) AS lift
FROM cells
