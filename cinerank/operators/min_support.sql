-- Movies with at least 1000 distinct valid ratings.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
),
stats AS (
  SELECT movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM valid GROUP BY movie_id
)
SELECT * FROM stats WHERE n_ratings >= 1000
