-- Mistyped product documents, with their values if they fit once the known changes of type are undone.
WITH patched AS (
    SELECT
        fetch_id, run_date,
        json_merge_patch(
            record,
            '{"quantity_sold": null}',
            json_object(
                'quantity_sold', CASE
                    WHEN json_type(record, '$.quantity_sold') = 'OBJECT' THEN record -> '$.quantity_sold.value'
                    ELSE record -> '$.quantity_sold'
                END,
                'categories', CASE
                    WHEN json_array_length(record, '$.categories') = 1 THEN record -> '$.categories[0]'
                    ELSE record -> '$.categories'
                END,
                'brand', CASE
                    WHEN json_type(record, '$.brand') = 'VARCHAR' THEN json_object('name', record -> '$.brand')
                    ELSE record -> '$.brand'
                END,
                'price', prices[1], 'list_price', prices[2], 'original_price', prices[3]
            )
        ) AS record
    FROM (
        SELECT *, [
            regexp_replace(price, '^"0*([0-9]+(\.[0-9]+)?)"$', '\1')::JSON
            FOR price IN json_extract(record, ['$.price', '$.list_price', '$.original_price'])
        ] AS prices
        FROM judged_records
        WHERE feed = 'product' AND reason = 'wrong_type'
    )
),
judged AS (
    SELECT
        fetch_id, run_date,
        (record ->> '$.id') IS NOT NULL
        AND NOT list_has_any(
            json_type(record, ['$.categories', '$.brand', '$.stock_item', '$.current_seller']),
            ['ARRAY', 'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE']
        )
        AND NOT list_has_any(
            json_type(record, ['$.price', '$.list_price', '$.original_price']), ['ARRAY', 'OBJECT', 'VARCHAR', 'BOOLEAN']
        )
        AND list_bool_and([
            coalesce(value::VARCHAR, 'null') = 'null'
            OR regexp_full_match(value, '-?[0-9]+') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
            FOR value IN json_extract(record, [
                '$.id', '$.categories.id', '$.stock_item.qty', '$.quantity_sold',
                '$.current_seller.id', '$.current_seller.store_id'
            ])
        ]) AS recovered,
        CASE WHEN recovered THEN record END AS document
    FROM patched
)
SELECT
    fetch_id, run_date, recovered,
    (document ->> '$.id')::BIGINT AS product_id,
    (document ->> '$.price')::DOUBLE AS price,
    (document ->> '$.list_price')::DOUBLE AS list_price,
    (document ->> '$.original_price')::DOUBLE AS original_price,
    (document ->> '$.quantity_sold')::BIGINT AS quantity_sold,
    (document ->> '$.categories.id')::BIGINT AS category_id,
    document ->> '$.brand.name' AS brand_name,
    recovered AND NOT EXISTS (
        SELECT 1 FROM good_products AS good
        WHERE good.run_date = judged.run_date AND good.product_id = (document ->> '$.id')::BIGINT
    ) AS fills_gap
FROM judged
