-- The versions of each product's name, brand, category and list price.
WITH documents AS (
    SELECT *, {'name': name, 'brand': brand_name, 'category': category_id, 'price': list_price} AS details
    FROM good_products
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY product_id, run_date)
),
starts AS (
    SELECT * FROM documents
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY product_id ORDER BY run_date)
)
SELECT
    product_id, (row_number() OVER runs)::INTEGER AS version, name, brand_name, category_id, list_price,
    run_date AS valid_from, lead(run_date) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY product_id ORDER BY run_date)
