-- Absent, mistyped and unexpected fields per run and feed.
WITH declared AS (SELECT *, string_split(path, '.') AS names FROM declared_fields),
objects AS (SELECT feed, run_date, fetch_id, position, names AS parent FROM arrived_fields WHERE arrived = 'OBJECT'),
issues AS (
    SELECT feed, run_date, fetch_id, position, path, 'mistyped' AS issue FROM mistyped_fields
    UNION
    SELECT feed, run_date, fetch_id, position, path, 'absent'
    FROM (SELECT * FROM objects JOIN declared USING (feed) WHERE names[:-2] = parent)
    ANTI JOIN arrived_fields USING (feed, fetch_id, position, names)
    UNION
    SELECT feed, run_date, fetch_id, position, path, 'unexpected'
    FROM arrived_fields AS field ANTI JOIN declared USING (feed, names)
    WHERE len(names) = 1 OR names[:-2] IN (SELECT names FROM declared WHERE feed = field.feed AND kind = 'object')
)
SELECT run_date, feed, path, issue, count(*) AS documents, run_documents
FROM issues
JOIN (SELECT run_date, feed, count(*) AS run_documents FROM objects WHERE len(parent) = 0 GROUP BY ALL)
    USING (run_date, feed)
GROUP BY ALL
