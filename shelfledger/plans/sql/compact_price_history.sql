-- One whole reading per product and day.
SELECT kept.*, source_rows, had_conflict
FROM stored_prices AS kept
JOIN (
    SELECT product_id, date_id, count(*) AS source_rows, count(DISTINCT reading) > 1 AS had_conflict
    FROM stored_prices AS reading
    GROUP BY product_id, date_id
) USING (product_id, date_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, date_id
    ORDER BY quantity_sold DESC, price DESC, list_price DESC, original_price DESC, stock_qty DESC, seller_id DESC
)
