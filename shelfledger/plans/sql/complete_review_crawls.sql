-- The products whose announced review pages are all good in a run.
SELECT run_date, requested_id, opening.last_page
FROM latest_good_pages AS opening JOIN latest_good_pages AS counted USING (feed, run_date, requested_id)
WHERE feed = 'review' AND opening.page = 1
GROUP BY ALL
HAVING count(*) FILTER (counted.page BETWEEN 1 AND opening.last_page) >= opening.last_page
