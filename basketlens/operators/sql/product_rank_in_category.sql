-- Every sold product ranked by revenue within its category, over purchase lines of all orders.
-- Revenue is summed per product before names and categories are looked up.
WITH sold AS (
    SELECT product_id, SUM(CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4))) AS total
    FROM order_items WHERE quantity > 0 GROUP BY product_id
)
SELECT category, product_id, name, CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(RANK() OVER (PARTITION BY category ORDER BY total DESC) AS INT) AS rank_in_category
FROM sold JOIN products USING (product_id)
ORDER BY category, rank_in_category, product_id
