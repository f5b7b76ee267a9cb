-- The stored products with only their prices refreshed.
SELECT
    product_id, stored.name, batch.price, batch.list_price, batch.original_price,
    stored.description, stored.category_id, stored.brand_name, stored.category_name
FROM latest_products AS batch LEFT JOIN stored_products AS stored USING (product_id)
UNION ALL
SELECT * FROM stored_products ANTI JOIN latest_products USING (product_id)
