-- Keys that are null, or for which one run brings different rows.
WITH different_rows(run_date, table_name, key_value, copies) AS (
    SELECT run_date, 'dim_products', product_id, count(*) FROM good_products
    GROUP BY
        run_date, product_id, name, price, list_price, original_price, description,
        category_id, brand_name, category_name
    UNION ALL
    SELECT run_date, 'dim_sellers', seller_id, count(*) FROM good_products
    GROUP BY run_date, seller_id, seller_link, seller_logo, seller_name, store_id
    UNION ALL
    SELECT run_date, 'dim_customers', author_id, count(*) FROM good_reviews
    GROUP BY run_date, author_id, author_name, author_fullname, author_region, author_created_time
    UNION ALL
    SELECT run_date, 'fact_reviews', review_id, count(*) FROM good_reviews
    GROUP BY run_date, review_id, customer_id, product_id, seller_id, rating, thank_count, date_id
)
SELECT
    run_date, table_name, key_value, if(key_value IS NULL, 'null_key', 'conflict') AS violation,
    count(*) AS distinct_rows, sum(copies)::BIGINT AS source_rows
FROM different_rows
GROUP BY run_date, table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
