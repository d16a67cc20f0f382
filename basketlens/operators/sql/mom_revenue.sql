-- Month-over-month revenue change for the latest 24 months with sales.
WITH monthly AS (
    SELECT substr(CAST(o.order_date AS STRING), 1, 7) AS ym,
           SUM(CAST(oi.quantity * oi.unit_price * (1 - oi.discount) AS DECIMAL(38,4))) AS revenue
    FROM order_items oi
    JOIN shop_orders o ON o.order_id = oi.order_id
    WHERE oi.quantity > 0
    GROUP BY substr(CAST(o.order_date AS STRING), 1, 7)
), latest AS (
    SELECT ym, revenue FROM monthly ORDER BY ym DESC LIMIT 24
), compared AS (
    SELECT ym, revenue, LAG(revenue) OVER (ORDER BY ym) AS prev_month_revenue FROM latest
)
SELECT ym,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(prev_month_revenue, 2) AS DECIMAL(38,2)) AS prev_month_revenue,
       CAST(ROUND(revenue - prev_month_revenue, 2) AS DECIMAL(38,2)) AS mom_change
FROM compared
ORDER BY ym
