-- The ten best-rated products among those with at least fifteen reviews.
WITH ratings AS (
    SELECT product_id, COUNT(*) AS num_reviews,
           CAST(ROUND(CAST(AVG(CAST(rating AS DOUBLE)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_rating
    FROM reviews
    GROUP BY product_id
)
SELECT product_id, name, category, avg_rating, num_reviews
FROM ratings JOIN products USING (product_id)
WHERE num_reviews >= 15
ORDER BY avg_rating DESC, product_id
LIMIT 10
