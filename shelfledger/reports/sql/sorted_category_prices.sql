-- All day prices of each category and day in ascending order, from which the quantiles are estimated.
SELECT category_id, date_id, list(reading.price ORDER BY reading.price) AS prices
FROM day_prices AS reading LEFT JOIN stored_products USING (product_id)
GROUP BY ALL
