-- Every distinct valid rating paired with every valid catalogue row of its movie.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
),
titles AS (
  SELECT movie_id, year, title
  FROM movie_titles
  WHERE regexp_replace(title, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
)
SELECT v.movie_id, v.customer_id, v.rating, v.rating_date, t.year, t.title
FROM valid v JOIN titles t ON v.movie_id = t.movie_id
