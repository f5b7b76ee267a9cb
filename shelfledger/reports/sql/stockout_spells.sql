-- Days without stock, grouped by the next day with stock.
SELECT
    sold_out.product_id,
    min(sold_out.date) AS first_date,
    max(sold_out.date) AS last_date,
    count(*) AS observed_days,
    stocked.date AS restocked_on,
    stocked.stock AS restocked_qty
FROM (SELECT * FROM product_days WHERE stock <= 0) AS sold_out
ASOF LEFT JOIN (SELECT * FROM product_days WHERE stock > 0) AS stocked
    ON sold_out.product_id = stocked.product_id AND sold_out.date < stocked.date
GROUP BY ALL
