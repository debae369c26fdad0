-- Dissenter reports for the parameter sets (R, M, U) = (10, 3, 25), (10, 5, 25), (1000, 3, 100), (10, 1, 10).
WITH params(r, m, u) AS (VALUES (10, 3, 25), (10, 5, 25), (1000, 3, 100), (10, 1, 10)),
valid AS (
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
  SELECT p.r, p.m, p.u, s.movie_id
  FROM params p JOIN stats s ON s.n_ratings >= p.r JOIN titles t ON s.movie_id = t.movie_id
  QUALIFY row_number() OVER (
    PARTITION BY p.r, p.m, p.u
    ORDER BY s.avg_rating DESC, t.year ASC NULLS FIRST, t.title DESC, s.movie_id) <= p.m
),
coverage AS (
  SELECT tp.r, tp.m, tp.u, v.customer_id, CAST(SUM(v.rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM (SELECT DISTINCT r, m, u, movie_id FROM top) tp JOIN valid v ON v.movie_id = tp.movie_id
  GROUP BY tp.r, tp.m, tp.u, v.customer_id
  HAVING COUNT(*) = tp.m
),
dissenters AS (
  SELECT r, m, u, customer_id FROM coverage
  QUALIFY row_number() OVER (PARTITION BY r, m, u ORDER BY avg_rating, customer_id) <= u
),
report AS (
  SELECT d.r, d.m, d.u, v.customer_id, t.title, t.year, v.rating_date
  FROM dissenters d
  JOIN valid v ON v.customer_id = d.customer_id
  JOIN titles t ON v.movie_id = t.movie_id
  QUALIFY row_number() OVER (
    PARTITION BY d.r, d.m, d.u, v.customer_id
    ORDER BY v.rating DESC, t.year ASC NULLS FIRST, t.title DESC, v.movie_id, v.rating_date ASC NULLS FIRST) = 1
)
SELECT CAST(r AS INTEGER) AS r, CAST(m AS INTEGER) AS m, CAST(u AS INTEGER) AS u,
       customer_id, title, year, rating_date
FROM report
