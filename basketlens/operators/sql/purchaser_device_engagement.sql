-- Average session length and pages viewed by device, over visits of customers who have ever ordered.
SELECT s.device,
       CAST(ROUND(CAST(AVG(s.duration_minutes) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_duration_minutes,
       CAST(ROUND(CAST(AVG(CAST(s.pages_viewed AS DOUBLE)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_pages_viewed
FROM web_sessions s
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id)
GROUP BY s.device
ORDER BY s.device
