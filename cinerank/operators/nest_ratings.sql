-- One array of distinct valid ratings per movie, sorted by customer, rating, date (NULL first).
WITH valid AS (
  SELECT DISTINCT movie_id, customer_id, rating, rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
SELECT movie_id,
       list(struct_pack(customer_id := customer_id, rating := rating, rating_date := rating_date)
            ORDER BY customer_id, rating, rating_date ASC NULLS FIRST) AS ratings
FROM valid GROUP BY movie_id
