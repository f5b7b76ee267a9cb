-- The type and frequency of every path.
SELECT
    feed,
    path,
    CASE
        WHEN bool_and(arrived = 'NULL') THEN 'string'
        WHEN bool_and(arrived IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(arrived IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(arrived IN ('NULL', 'BOOLEAN')) THEN 'boolean'
        WHEN bool_and(arrived IN ('NULL', 'OBJECT')) THEN 'struct'
        WHEN bool_and(arrived IN ('NULL', 'ARRAY')) THEN 'array'
        ELSE 'string'
    END AS data_type,
    count(DISTINCT (fetch_id, position)) AS documents,
    count(DISTINCT (fetch_id, position)) FILTER (arrived = 'NULL') AS null_documents
FROM arrived_fields
WHERE len(names) > 0
GROUP BY feed, path
