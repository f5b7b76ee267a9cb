-- Each delivered record with the reason for which it is rejected, or else its id.
SELECT *, CASE WHEN reason IS NULL THEN (record ->> '$.id')::BIGINT END AS id
FROM (
    SELECT
        delivered.*,
        CASE
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' OR is_mistyped THEN 'wrong_type'
            WHEN (record ->> '$.id') IS NULL THEN 'null_id'
        END AS reason
    FROM delivered_records AS delivered
    LEFT JOIN (SELECT DISTINCT feed, fetch_id, position, true AS is_mistyped FROM mistyped_fields)
        USING (feed, fetch_id, position)
)
