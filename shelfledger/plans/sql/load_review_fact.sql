-- The stored reviews with the latest copies upserted.
SELECT review_id, customer_id, product_id, seller_id, rating, thank_count, date_id FROM latest_reviews
UNION ALL
SELECT * FROM stored_reviews ANTI JOIN latest_reviews USING (review_id)
