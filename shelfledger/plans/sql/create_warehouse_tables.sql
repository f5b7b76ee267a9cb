-- Every column of the six tables, with its position, type and null count.
WITH layouts(table_name, columns) AS (VALUES
    ('dim_products', [
        'product_id bigint', 'name string', 'price double', 'list_price double', 'original_price double',
        'description string', 'category_id bigint', 'brand_name string', 'category_name string'
    ]),
    ('dim_sellers', [
        'seller_id bigint', 'seller_link string', 'seller_logo string', 'seller_name string', 'store_id bigint'
    ]),
    ('dim_customers', [
        'customer_id bigint', 'name string', 'fullname string', 'region string', 'created_time timestamp'
    ]),
    ('dim_date', [
        'date_id bigint', 'date date', 'year int', 'month int', 'day int', 'weekday string', 'day_of_week int',
        'week_of_year int', 'quarter int', 'is_weekend boolean'
    ]),
    ('fact_daily_products_prices', [
        'product_id bigint', 'price double', 'list_price double', 'original_price double', 'stock_qty bigint',
        'quantity_sold bigint', 'seller_id bigint', 'date_id bigint'
    ]),
    ('fact_reviews', [
        'review_id bigint', 'customer_id bigint', 'product_id bigint', 'seller_id bigint', 'rating bigint',
        'thank_count bigint', 'date_id bigint'
    ])
),
counts(table_name, table_rows, filled) AS (
    SELECT 'dim_products', count(*), [unpack(count(COLUMNS(*)))] FROM stored_products
    UNION ALL SELECT 'dim_sellers', count(*), [unpack(count(COLUMNS(*)))] FROM stored_sellers
    UNION ALL SELECT 'dim_customers', count(*), [unpack(count(COLUMNS(*)))] FROM stored_customers
    UNION ALL SELECT 'dim_date', count(*), [unpack(count(COLUMNS(*)))] FROM stored_dates
    UNION ALL SELECT 'fact_daily_products_prices', count(*), [unpack(count(COLUMNS(*)))] FROM stored_prices
    UNION ALL SELECT 'fact_reviews', count(*), [unpack(count(COLUMNS(*)))] FROM stored_reviews
)
SELECT
    table_name,
    split_part(definition, ' ', 1) AS column_name,
    position::INTEGER AS position,
    split_part(definition, ' ', 2) AS data_type,
    position = 1 AND table_name <> 'fact_daily_products_prices' AS is_key,
    table_rows,
    table_rows - filled[position] AS null_rows
FROM (SELECT table_name, unnest(columns) AS definition, generate_subscripts(columns, 1) AS position FROM layouts)
JOIN counts USING (table_name)
