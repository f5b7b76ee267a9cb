-- The stored products with the latest documents upserted.
SELECT product_id, name, price, list_price, original_price, description, category_id, brand_name, category_name
FROM latest_products
UNION ALL
SELECT * FROM stored_products ANTI JOIN latest_products USING (product_id)
