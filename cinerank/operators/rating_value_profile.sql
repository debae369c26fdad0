-- Rows and distinct valid rows per rating value, NULL included.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
),
all_rows AS (SELECT rating, COUNT(*) AS n_rows FROM movie_ratings GROUP BY rating),
valid_rows AS (SELECT rating, COUNT(*) AS n_valid FROM valid GROUP BY rating)
SELECT a.rating, a.n_rows, COALESCE(v.n_valid, 0) AS n_valid,
       CASE WHEN a.rating IS NULL THEN NULL ELSE a.rating BETWEEN 1 AND 5 END AS in_range
FROM all_rows a LEFT JOIN valid_rows v ON a.rating IS NOT DISTINCT FROM v.rating
