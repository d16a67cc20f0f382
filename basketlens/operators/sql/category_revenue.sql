-- Revenue, orders and average order value per category, over purchase lines of all orders.
-- Lines are first summed per category and order, so the orders need no distinct count.
WITH order_totals AS (
    SELECT category, order_id, SUM(CAST(quantity * order_items.unit_price * (1 - discount) AS DECIMAL(38,4))) AS spent
    FROM products JOIN order_items USING (product_id)
    WHERE quantity > 0
    GROUP BY category, order_id
), category_totals AS (
    SELECT category, COUNT(*) AS num_orders, CAST(SUM(spent) AS DECIMAL(28,4)) AS total
    FROM order_totals GROUP BY category
)
SELECT category, num_orders, CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(ROUND(total / CAST(num_orders AS DECIMAL(18,0)), 2) AS DECIMAL(38,2)) AS aov
FROM category_totals
ORDER BY net_revenue DESC
