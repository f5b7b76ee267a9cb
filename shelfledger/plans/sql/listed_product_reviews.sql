-- Good reviews that were requested for an id listed in their run.
SELECT * FROM good_reviews AS review
SEMI JOIN good_entries AS entry ON entry.run_date = review.run_date AND entry.product_id = review.requested_id
