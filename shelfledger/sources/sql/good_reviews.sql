-- Usable reviews, flat and typed. Epochs outside the years 1900 to 9999 give null.
SELECT
    fetch_id, position, run_date, requested_id, page,
    id AS review_id,
    (record ->> '$.customer_id')::BIGINT AS customer_id,
    (record ->> '$.product_id')::BIGINT AS product_id,
    (record ->> '$.seller.id')::BIGINT AS seller_id,
    (record ->> '$.rating')::BIGINT AS rating,
    (record ->> '$.thank_count')::BIGINT AS thank_count,
    CASE WHEN year(written) BETWEEN 1900 AND 9999 THEN written END AS created_at,
    strftime(created_at, '%Y%m%d')::BIGINT AS date_id,
    (record ->> '$.created_by.id')::BIGINT AS author_id,
    record ->> '$.created_by.name' AS author_name,
    record ->> '$.created_by.full_name' AS author_fullname,
    record ->> '$.created_by.region' AS author_region,
    CASE WHEN year(opened) BETWEEN 1900 AND 9999 THEN opened END AS author_created_time
FROM (
    SELECT
        *,
        try(make_timestamp((record ->> '$.created_at')::BIGINT * 1000000)) AS written,
        try(make_timestamp((record ->> '$.created_by.created_time')::BIGINT * 1000000)) AS opened
    FROM judged_records
    WHERE feed = 'review' AND reason IS NULL
)
