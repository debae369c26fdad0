-- Movie count and mean paired with every valid catalogue row of the movie.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
),
titles AS (
  SELECT movie_id, year, title
  FROM movie_titles
  WHERE regexp_replace(title, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
),
stats AS (
  SELECT movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM valid GROUP BY movie_id
)
SELECT s.movie_id, s.n_ratings, s.avg_rating, t.year, t.title
FROM stats s JOIN titles t ON s.movie_id = t.movie_id
