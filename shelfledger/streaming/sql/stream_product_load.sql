-- The price rows of the delivered days, with the final product and seller names.
SELECT product_id, date_id, reading.price, stock_qty, seller_id, name, seller_name
FROM database_price_append AS reading
JOIN load_product_dimension USING (product_id)
LEFT JOIN load_seller_dimension USING (seller_id)
