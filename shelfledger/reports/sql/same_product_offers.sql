-- Products that share a normalised name, with the cheapest of them.
WITH named AS (
    SELECT
        product_id,
        trim(regexp_replace(nfc_normalize(lower(name)), '[ \t\n\r]+', ' ', 'g'), ' ') AS match_name,
        price
    FROM stored_products
    WHERE price > 0 AND isfinite(price)
)
SELECT
    *,
    count(*) OVER (PARTITION BY match_name) AS offers,
    first(product_id) OVER cheapest_first AS cheapest_product_id,
    first(price) OVER cheapest_first AS cheapest_price
FROM named
WHERE match_name <> ''
WINDOW cheapest_first AS (PARTITION BY match_name ORDER BY price, product_id)
QUALIFY offers > 1
