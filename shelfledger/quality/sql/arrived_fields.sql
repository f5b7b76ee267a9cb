-- Every field of every product and review document, at any depth of objects.
WITH RECURSIVE fields AS (
    SELECT feed, run_date, fetch_id, position, []::VARCHAR[] AS names, record AS value
    FROM delivered_records
    WHERE feed <> 'listing'
    UNION ALL
    SELECT
        feed, run_date, fetch_id, position, list_append(names, name),
        json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields WHERE json_type(value) = 'OBJECT')
)
SELECT * EXCLUDE (value), array_to_string(names, '.') AS path, coalesce(json_type(value), 'NULL') AS arrived FROM fields
