-- Price cuts that stay above the lowest price of the 30 days before.
SELECT
    today.product_id,
    today.date,
    today.price,
    arg_max(earlier.price, earlier.date) AS previous_price,
    min(earlier.price) AS lowest_price,
    first(earlier.date ORDER BY earlier.price, earlier.date DESC) AS lowest_on
FROM product_days AS today
JOIN product_days AS earlier ON earlier.product_id = today.product_id AND today.date - earlier.date BETWEEN 1 AND 30
WHERE earlier.price IS NOT NULL
GROUP BY today.product_id, today.date, today.price
HAVING today.price < previous_price AND today.price > lowest_price
