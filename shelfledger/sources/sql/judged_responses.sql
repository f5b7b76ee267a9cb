-- Each response once, with the reason for which it is rejected whole.
SELECT
    *,
    CASE
        WHEN status_code IS NULL THEN 'no_response'
        WHEN status_code <> 200 THEN 'bad_status'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN feed <> 'product' AND json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    END AS reason,
    CASE
        WHEN json_type(document, '$.paging.last_page') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.paging.last_page' AS BIGINT)
    END AS last_page
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM landed_rows)
