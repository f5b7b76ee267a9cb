-- Changes of the seller behind a product's cheapest offer.
WITH offers AS (
    SELECT * FROM stored_prices
    WHERE product_id IS NOT NULL AND date_id IS NOT NULL AND seller_id IS NOT NULL AND price > 0 AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY product_id, date_id ORDER BY price, seller_id) = 1
)
SELECT
    earlier.seller_id AS from_seller_id,
    later.seller_id AS to_seller_id,
    count(*) AS takeovers,
    count(DISTINCT later.product_id) AS products,
    count(*) FILTER (later.price < earlier.price) AS undercuts,
    avg(later.price / earlier.price) AS avg_price_ratio
FROM offers AS later
ASOF JOIN offers AS earlier ON later.product_id = earlier.product_id AND later.date_id > earlier.date_id
GROUP BY ALL
HAVING from_seller_id <> to_seller_id
