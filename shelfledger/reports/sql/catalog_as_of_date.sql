-- Each product's last offer up to 2024-11-20.
SELECT
    product_id, date AS observed_on, (DATE '2024-11-20' - date)::INTEGER AS age_days,
    offer.price, stock_qty, seller_id, name, seller_name
FROM stored_prices AS offer
JOIN stored_dates USING (date_id)
LEFT JOIN stored_products USING (product_id)
LEFT JOIN stored_sellers USING (seller_id)
WHERE product_id IS NOT NULL AND date <= DATE '2024-11-20' AND offer.price > 0 AND isfinite(offer.price)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC, offer.price, seller_id, stock_qty) = 1
