-- Mean ratings per product over a month, three months and all time so far.
WITH rated AS (
    SELECT product_id, date_trunc('month', date)::DATE AS written, rating
    FROM dated_reviews
    WHERE rating BETWEEN 1 AND 5
)
SELECT
    product_id,
    month_start,
    count(*) FILTER (written = month_start) AS reviews,
    avg(rating) FILTER (written = month_start) AS avg_rating,
    avg(rating) FILTER (date_diff('month', written, month_start) <= 2) AS avg_rating_3m,
    count(*) AS reviews_to_date,
    avg(rating) AS avg_rating_to_date
FROM (SELECT DISTINCT product_id, written AS month_start FROM rated) JOIN rated USING (product_id)
WHERE written <= month_start
GROUP BY product_id, month_start
