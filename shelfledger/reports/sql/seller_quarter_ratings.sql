-- Reviews per seller and quarter.
SELECT
    seller_id, year, quarter, seller_name,
    count(*) AS reviews, count(stars) AS rated_reviews,
    min(stars) AS min_rating, max(stars) AS max_rating, avg(stars) AS avg_rating,
    coalesce(sum(thank_count), 0)::BIGINT AS thanks
FROM (SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars FROM stored_reviews)
LEFT JOIN stored_dates USING (date_id)
LEFT JOIN stored_sellers USING (seller_id)
GROUP BY ALL
