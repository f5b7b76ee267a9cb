-- The stored days, and the needed ones that were absent.
SELECT * FROM stored_dates UNION ALL SELECT * FROM database_insert_absent_dates
