-- Every field of the three record shapes, with its kind.
WITH shapes(feed, kind, paths) AS (VALUES
    ('listing', 'int', ['id']),
    ('product', 'int', ['id', 'categories.id', 'stock_item.qty', 'quantity_sold']),
    ('product', 'int', ['current_seller.id', 'current_seller.store_id']),
    ('product', 'num', ['price', 'list_price', 'original_price']),
    ('product', 'str', ['name', 'description', 'categories.name', 'brand.name']),
    ('product', 'str', ['current_seller.link', 'current_seller.logo', 'current_seller.name']),
    ('product', 'object', ['categories', 'brand', 'stock_item', 'current_seller']),
    ('review', 'int', ['id', 'customer_id', 'product_id', 'seller.id', 'rating', 'thank_count', 'created_at']),
    ('review', 'int', ['created_by.id', 'created_by.created_time']),
    ('review', 'str', ['created_by.name', 'created_by.full_name', 'created_by.region']),
    ('review', 'object', ['seller', 'created_by'])
)
SELECT feed, kind, unnest(paths) AS path FROM shapes
