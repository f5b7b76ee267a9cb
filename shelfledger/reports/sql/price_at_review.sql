-- Each review with its product's last day price up to its day.
SELECT review_id, review.product_id, review.date_id, rating, known.date_id AS price_date_id, price
FROM stored_reviews AS review
ASOF LEFT JOIN day_prices AS known ON review.product_id = known.product_id AND review.date_id >= known.date_id
