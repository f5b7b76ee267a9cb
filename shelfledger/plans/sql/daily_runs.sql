-- The runs of the daily job.
SELECT DISTINCT run_date, strftime(run_date, '%Y%m%d')::BIGINT AS date_id FROM listing_responses
