-- Each customer's latest rating of each movie; unknown dates come first, then the highest rating wins.
WITH dated AS (
  SELECT movie_id, customer_id, rating,
         CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN TRY_CAST(replace(rating_date, '/', '-') AS DATE) END AS day
  FROM movie_ratings WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
SELECT movie_id, customer_id, rating, day AS rating_date FROM dated
QUALIFY row_number() OVER (PARTITION BY movie_id, customer_id ORDER BY day DESC NULLS LAST, rating DESC) = 1
