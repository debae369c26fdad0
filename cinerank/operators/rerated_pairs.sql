-- Movie and customer pairs with two or more distinct valid ratings.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
SELECT movie_id, customer_id, COUNT(*) AS n_ratings, MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM valid GROUP BY movie_id, customer_id HAVING COUNT(*) >= 2
