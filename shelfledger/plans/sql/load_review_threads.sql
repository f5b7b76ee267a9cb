-- The latest copy of each review as message 0, followed by those of its comments that are objects.
WITH latest AS (
    SELECT DISTINCT ON (id) id AS review_id, (record ->> '$.product_id')::BIGINT AS product_id, record
    FROM judged_records
    WHERE feed = 'review' AND reason IS NULL
    ORDER BY run_date DESC, fetch_id DESC, position DESC
),
comments AS (
    SELECT review_id, product_id, generate_subscripts(items, 1)::INTEGER AS place, unnest(items) AS item
    FROM (SELECT *, json_extract(record, '$.comments[*]') AS items FROM latest)
    WHERE json_type(record, '$.comments') = 'ARRAY'
)
SELECT review_id, 0 AS message_number, product_id, NULL::VARCHAR AS sender, record ->> '$.content' AS content FROM latest
UNION ALL
SELECT review_id, place, product_id, item ->> '$.from', item ->> '$.content' FROM comments WHERE json_type(item) = 'OBJECT'
