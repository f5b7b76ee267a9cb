-- Delivered reviews that are new or differ from the stored ones.
SELECT
    incoming.review_id,
    if(stored.review_id IS NULL, 'insert', 'update') AS change,
    CASE WHEN change = 'update' THEN concat_ws(
        ',',
        if(stored.customer_id IS DISTINCT FROM incoming.customer_id, 'customer_id', NULL),
        if(stored.product_id IS DISTINCT FROM incoming.product_id, 'product_id', NULL),
        if(stored.seller_id IS DISTINCT FROM incoming.seller_id, 'seller_id', NULL),
        if(stored.rating IS DISTINCT FROM incoming.rating, 'rating', NULL),
        if(stored.thank_count IS DISTINCT FROM incoming.thank_count, 'thank_count', NULL),
        if(stored.date_id IS DISTINCT FROM incoming.date_id, 'date_id', NULL)
    ) END AS changed_columns,
    stored.rating AS old_rating,
    incoming.rating AS new_rating,
    stored.thank_count AS old_thank_count,
    incoming.thank_count AS new_thank_count
FROM latest_reviews AS incoming LEFT JOIN stored_reviews AS stored ON stored.review_id = incoming.review_id
WHERE changed_columns IS DISTINCT FROM ''
