-- Listed products whose details came over six hours late or never.
SELECT run_date, product_id, listed_at, detail_at, if(detail_at IS NULL, 'missing', 'late') AS state
FROM (SELECT run_date, product_id, min(landed_at) AS listed_at FROM good_entries GROUP BY ALL)
LEFT JOIN (SELECT run_date, requested_id AS product_id, min(landed_at) AS detail_at FROM good_products GROUP BY 1, 2)
    USING (run_date, product_id)
WHERE detail_at IS NULL OR detail_at > listed_at + INTERVAL 6 HOUR
