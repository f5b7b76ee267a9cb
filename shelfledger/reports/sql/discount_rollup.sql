-- Discounts per day, by brand, by category and in all.
WITH offers AS (
    SELECT date_id, category_id, brand_name, offer.price, offer.list_price
    FROM stored_prices AS offer LEFT JOIN stored_products USING (product_id)
    WHERE product_id IS NOT NULL AND date_id IS NOT NULL
        AND offer.price > 0 AND isfinite(offer.price) AND offer.list_price > 0 AND isfinite(offer.list_price)
    QUALIFY row_number() OVER (PARTITION BY product_id, date_id ORDER BY offer.price, offer.list_price) = 1
),
levels AS (
    SELECT 'brand' AS level, * FROM offers
    UNION ALL SELECT 'category', * REPLACE (NULL AS brand_name) FROM offers
    UNION ALL SELECT 'day', * REPLACE (NULL AS category_id, NULL AS brand_name) FROM offers
)
SELECT
    date_id, level, category_id, brand_name,
    count(*) AS offers, count(*) FILTER (price < list_price) AS discounted_offers,
    avg(price / list_price) AS avg_price_ratio, min(price / list_price) AS min_price_ratio
FROM levels
GROUP BY ALL
