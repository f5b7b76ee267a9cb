-- Usable product documents, flat and typed.
SELECT
    fetch_id, run_date, landed_at, requested_id,
    strftime(run_date, '%Y%m%d')::BIGINT AS date_id,
    id AS product_id,
    record ->> '$.name' AS name,
    (record ->> '$.price')::DOUBLE AS price,
    (record ->> '$.list_price')::DOUBLE AS list_price,
    (record ->> '$.original_price')::DOUBLE AS original_price,
    record ->> '$.description' AS description,
    (record ->> '$.categories.id')::BIGINT AS category_id,
    record ->> '$.brand.name' AS brand_name,
    record ->> '$.categories.name' AS category_name,
    (record ->> '$.stock_item.qty')::BIGINT AS stock_qty,
    (record ->> '$.quantity_sold')::BIGINT AS quantity_sold,
    (record ->> '$.current_seller.id')::BIGINT AS seller_id,
    record ->> '$.current_seller.link' AS seller_link,
    record ->> '$.current_seller.logo' AS seller_logo,
    record ->> '$.current_seller.name' AS seller_name,
    (record ->> '$.current_seller.store_id')::BIGINT AS store_id
FROM judged_records
WHERE feed = 'product' AND reason IS NULL
