-- Days with at least five reviews and five times the mean of the 28 days before.
SELECT
    product_id,
    date,
    count(*) AS reviews,
    coalesce(sum(count(*)) OVER four_weeks, 0)::BIGINT AS prior_reviews,
    count(DISTINCT customer_id) AS reviewers,
    count(*) FILTER (rating = 5) AS five_star_reviews
FROM dated_reviews
WHERE product_id IS NOT NULL
GROUP BY product_id, date
WINDOW four_weeks AS (
    PARTITION BY product_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY reviews >= 5 AND 28 * reviews >= 5 * prior_reviews
