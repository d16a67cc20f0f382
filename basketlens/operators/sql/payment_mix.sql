-- Order count and share of each payment method within each customer country.
WITH counts AS (
    SELECT c.country, o.payment_method, COUNT(*) AS n
    FROM shop_orders o
    JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY c.country, o.payment_method
)
SELECT country, payment_method, n,
       CAST(ROUND(CAST(CAST(n AS DOUBLE) / CAST(SUM(n) OVER (PARTITION BY country) AS DOUBLE) AS DECIMAL(38,12)), 3) AS DOUBLE) AS share
FROM counts
ORDER BY country, n DESC, payment_method
