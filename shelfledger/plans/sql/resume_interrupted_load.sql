-- Control totals of the six tables after an undisturbed daily load.
WITH products AS (
    SELECT DISTINCT ON (product_id) * FROM (FROM listed_product_documents UNION ALL BY NAME FROM stored_products)
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC
),
sellers AS (
    SELECT DISTINCT ON (seller_id) * FROM (FROM listed_product_documents UNION ALL BY NAME FROM stored_sellers)
    WHERE seller_id IS NOT NULL
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC
),
customers AS (
    SELECT DISTINCT ON (customer_id) * FROM (
        SELECT *, NULL::DATE AS run_date, 0 AS fetch_id, 0 AS position FROM stored_customers
        UNION ALL
        SELECT author_id, author_name, author_fullname, author_region, author_created_time, run_date, fetch_id, position
        FROM listed_product_reviews
    )
    WHERE customer_id IS NOT NULL
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC, position DESC
),
reviews AS (
    SELECT DISTINCT ON (review_id) * FROM (FROM listed_product_reviews UNION ALL BY NAME FROM stored_reviews)
    ORDER BY run_date DESC NULLS LAST, fetch_id DESC, position DESC
),
prices AS (
    SELECT * FROM listed_product_documents QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY product_id, run_date)
    UNION ALL BY NAME
    SELECT * FROM stored_prices ANTI JOIN daily_runs USING (date_id)
),
new_days AS (
    SELECT date_id FROM daily_runs
    UNION SELECT date_id FROM listed_product_reviews WHERE date_id IS NOT NULL
    EXCEPT SELECT date_id FROM stored_dates
),
cells(table_name, id, control, cells) AS (
    SELECT 'dim_products', product_id, category_id,
        json_array(name, price, list_price, original_price, description, category_id, brand_name, category_name)
    FROM products
    UNION ALL
    SELECT 'dim_sellers', seller_id, store_id, json_array(seller_link, seller_logo, seller_name, store_id) FROM sellers
    UNION ALL
    SELECT 'dim_customers', customer_id, length(name), json_array(name, fullname, region, created_time) FROM customers
    UNION ALL
    SELECT 'dim_date', date_id, day_of_week,
        json_array(date, year, month, day, weekday, day_of_week, week_of_year, quarter, is_weekend)
    FROM stored_dates
    UNION ALL
    SELECT 'dim_date', date_id, isodow(strptime(date_id::VARCHAR, '%Y%m%d')), json_array() FROM new_days
    UNION ALL
    SELECT 'fact_daily_products_prices', product_id, stock_qty,
        json_array(product_id, price, list_price, original_price, stock_qty, quantity_sold, seller_id, date_id)
    FROM prices
    UNION ALL
    SELECT 'fact_reviews', review_id, thank_count,
        json_array(customer_id, product_id, seller_id, rating, thank_count, date_id)
    FROM reviews
)
SELECT
    table_name,
    count(cells) AS table_rows,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(len([kind FOR kind IN json_type(cells, '$[*]') IF kind = 'NULL'])), 0)::BIGINT AS null_cells,
    coalesce(sum(control), 0)::DECIMAL(38, 0) AS control_total
FROM unnest([
    'dim_products', 'dim_sellers', 'dim_customers', 'dim_date', 'fact_daily_products_prices', 'fact_reviews'
]) AS warehouse(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
