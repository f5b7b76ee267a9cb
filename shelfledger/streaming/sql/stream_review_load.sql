-- The final reviews with their customer's name and their weekday.
WITH days AS (
    SELECT date_id, weekday FROM stored_dates
    UNION ALL
    SELECT DISTINCT date_id, dayname(created_at) FROM good_reviews ANTI JOIN stored_dates USING (date_id)
)
SELECT review.*, name AS customer_name, weekday
FROM load_review_fact AS review LEFT JOIN load_customer_dimension USING (customer_id) LEFT JOIN days USING (date_id)
