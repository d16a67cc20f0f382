-- The twenty customers with the highest lifetime spend over purchase lines of any order.
WITH order_revenue AS (
    SELECT order_id, SUM(CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4))) AS revenue
    FROM order_items
    WHERE quantity > 0
    GROUP BY order_id
), spend AS (
    SELECT customer_id, CAST(ROUND(SUM(revenue), 2) AS DECIMAL(38,2)) AS lifetime_spend
    FROM order_revenue JOIN shop_orders USING (order_id)
    GROUP BY customer_id
)
SELECT customer_id, name, city, signup_date, lifetime_spend
FROM spend JOIN customers USING (customer_id)
ORDER BY lifetime_spend DESC, customer_id
LIMIT 20
