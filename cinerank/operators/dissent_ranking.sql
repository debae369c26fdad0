-- Every covering customer ranked by mean on the top movies, then customer id.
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
),
top AS (
  SELECT s.movie_id, s.n_ratings, s.avg_rating, t.year, t.title,
         row_number() OVER (ORDER BY s.avg_rating DESC, t.year ASC NULLS FIRST, t.title DESC, s.movie_id) AS rank
  FROM stats s JOIN titles t ON s.movie_id = t.movie_id
  WHERE s.n_ratings >= 10
  QUALIFY rank <= 3
),
coverage AS (
  SELECT customer_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM valid WHERE movie_id IN (SELECT movie_id FROM top)
  GROUP BY customer_id HAVING COUNT(*) = 3
)
SELECT customer_id, avg_rating, row_number() OVER (ORDER BY avg_rating, customer_id) AS rank FROM coverage
