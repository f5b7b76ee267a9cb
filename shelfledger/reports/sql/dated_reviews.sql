-- The stored reviews whose date is known.
SELECT review.*, date FROM stored_reviews AS review JOIN stored_dates USING (date_id) WHERE date IS NOT NULL
