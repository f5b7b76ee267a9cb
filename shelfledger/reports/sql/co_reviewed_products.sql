-- The five products that share the most customers with each product.
WITH audiences AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM stored_reviews
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT
    own.product_id,
    row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id)::INTEGER AS rank,
    other.product_id AS related_product_id,
    count(*) AS shared_reviewers,
    count(*) / (own.size + other.size - count(*)) AS jaccard
FROM audiences AS own JOIN audiences AS other USING (customer_id)
WHERE own.product_id <> other.product_id
GROUP BY own.product_id, other.product_id, own.size, other.size
HAVING count(*) >= 2
QUALIFY rank <= 5
