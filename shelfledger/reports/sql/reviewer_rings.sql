-- Connected groups of customers who met on at least three products.
WITH RECURSIVE links AS (
    SELECT own.customer_id, other.customer_id AS partner
    FROM stored_reviews AS own JOIN stored_reviews AS other USING (product_id, date_id)
    WHERE own.customer_id <> other.customer_id
    GROUP BY ALL
    HAVING count(DISTINCT product_id) >= 3
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT reach.customer_id, partner FROM reach JOIN links ON links.customer_id = reached
)
SELECT customer_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, links
FROM (SELECT customer_id, min(reached) AS ring_id FROM reach GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS links FROM links GROUP BY ALL) USING (customer_id)
