-- Customers with orders in exactly three distinct calendar quarters since 2024-04-01.
SELECT customer_id, COUNT(DISTINCT year(order_date) * 10 + quarter(order_date)) AS active_quarters
FROM shop_orders
WHERE order_date >= DATE '2024-04-01'
GROUP BY customer_id
HAVING COUNT(DISTINCT year(order_date) * 10 + quarter(order_date)) = 3
ORDER BY customer_id
