-- The latest document of each product.
SELECT * FROM good_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, fetch_id DESC) = 1
