-- Count and unrounded mean rating per customer.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
SELECT customer_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
FROM valid GROUP BY customer_id
