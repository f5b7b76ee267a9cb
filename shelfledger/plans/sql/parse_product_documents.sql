-- One typed row per usable product response.
SELECT * EXCLUDE (landed_at, date_id) FROM good_products
