-- Each customer's favourite titled rating: rating desc, year asc (unknown first), title desc, movie id, date (NULL first).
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
SELECT v.customer_id, v.movie_id, v.rating, t.year, t.title, v.rating_date
FROM valid v JOIN titles t ON v.movie_id = t.movie_id
QUALIFY row_number() OVER (
  PARTITION BY v.customer_id
  ORDER BY v.rating DESC, t.year ASC NULLS FIRST, t.title DESC, v.movie_id, v.rating_date ASC NULLS FIRST) = 1
