-- The stored sellers with their latest descriptions upserted.
SELECT seller_id, seller_link, seller_logo, seller_name, store_id
FROM good_products
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY run_date DESC, fetch_id DESC) = 1
UNION ALL
SELECT * FROM stored_sellers ANTI JOIN good_products USING (seller_id)
