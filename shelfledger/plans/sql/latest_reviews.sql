-- The latest copy of each review.
SELECT * FROM good_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY run_date DESC, fetch_id DESC, position DESC) = 1
