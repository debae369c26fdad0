-- Mean distance of each customer's ratings from the mean of everyone else's on the same movie.
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
),
movies AS (SELECT movie_id, SUM(rating) AS s, COUNT(*) AS n FROM valid GROUP BY movie_id),
own AS (SELECT movie_id, customer_id, SUM(rating) AS s, COUNT(*) AS n FROM valid GROUP BY ALL)
SELECT v.customer_id, COUNT(*) AS n_ratings,
       AVG(ABS(v.rating - CAST(m.s - o.s AS DOUBLE) / (m.n - o.n))) AS avg_distance
FROM valid v JOIN movies m USING (movie_id)
JOIN own o ON o.movie_id = v.movie_id AND o.customer_id = v.customer_id
WHERE m.n > o.n
GROUP BY v.customer_id
