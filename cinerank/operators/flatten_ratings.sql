-- Customer and rating of every distinct valid rating (a multiset).
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
SELECT customer_id, rating FROM valid
