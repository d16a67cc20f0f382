-- Share of order lines that are returns, per category.
SELECT p.category,
       CAST(ROUND(CAST(CAST(SUM(CASE WHEN oi.quantity < 0 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS DECIMAL(38,12)), 4) AS DOUBLE) AS return_rate
FROM order_items oi
JOIN products p ON p.product_id = oi.product_id
GROUP BY p.category
ORDER BY return_rate DESC
