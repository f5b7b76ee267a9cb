-- Declared fields whose value is neither null nor of their kind.
SELECT feed, run_date, fetch_id, position, path
FROM (SELECT *, json_type(record, '$.' || path) AS arrived FROM delivered_records JOIN declared_fields USING (feed))
WHERE arrived <> 'NULL' AND NOT CASE kind
    WHEN 'int' THEN arrived IN ('BIGINT', 'UBIGINT') AND try_cast(record ->> ('$.' || path) AS BIGINT) IS NOT NULL
    WHEN 'num' THEN arrived IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN 'object' THEN arrived = 'OBJECT'
    ELSE true
END
