-- Distinct authors per category and month, year or all time, which the sketches estimate.
SELECT category_id, period, count(*) AS reviews, count(DISTINCT customer_id) AS authors
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM dated_reviews)
LEFT JOIN stored_products USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
