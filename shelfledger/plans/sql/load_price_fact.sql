-- The stored prices with every run day replaced.
SELECT * FROM database_price_append
UNION ALL
SELECT * FROM stored_prices ANTI JOIN product_responses ON date_id = strftime(run_date, '%Y%m%d')::BIGINT
