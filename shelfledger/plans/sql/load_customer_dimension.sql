-- The stored customers with the latest description of each author upserted.
SELECT * FROM stored_customers ANTI JOIN good_reviews ON author_id = stored_customers.customer_id
UNION ALL
SELECT author_id, author_name, author_fullname, author_region, author_created_time
FROM good_reviews
WHERE author_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY run_date DESC, fetch_id DESC, position DESC) = 1
