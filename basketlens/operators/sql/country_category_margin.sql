-- Gross margin of every country and category pair, discount applied to price and cost alike.
WITH order_margin AS (
    SELECT order_id, category,
           SUM(CAST(quantity * (order_items.unit_price - cost) * (1 - discount) AS DECIMAL(38,4))) AS margin
    FROM order_items JOIN products USING (product_id)
    WHERE quantity > 0
    GROUP BY order_id, category
)
SELECT country, category, CAST(ROUND(SUM(margin), 2) AS DECIMAL(38,2)) AS gross_margin
FROM order_margin JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
GROUP BY country, category
ORDER BY country, gross_margin DESC
