-- One typed row per delivered review.
SELECT * EXCLUDE (requested_id, page, date_id) FROM good_reviews
