-- Each movie's span of rated days with the greatest excess over twice its usual rate, from all spans.
WITH dated AS (
  SELECT movie_id, rating,
         CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN TRY_CAST(replace(rating_date, '/', '-') AS DATE) END AS day
  FROM (SELECT DISTINCT movie_id, customer_id, rating, rating_date FROM movie_ratings
        WHERE customer_id IS NOT NULL AND rating IS NOT NULL)
),
movies AS (
  SELECT movie_id, count(*) AS total, date_diff('day', min(day), max(day)) + 1 AS lifetime
  FROM dated WHERE day IS NOT NULL GROUP BY movie_id
),
daily AS (
  SELECT movie_id, day,
         sum(count(*)) OVER w AS n_until, sum(count(*)) OVER w - count(*) AS n_before,
         sum(sum(rating)) OVER w AS stars_until, sum(sum(rating)) OVER w - sum(rating) AS stars_before
  FROM dated WHERE day IS NOT NULL GROUP BY movie_id, day
  WINDOW w AS (PARTITION BY movie_id ORDER BY day)
),
spans AS (
  SELECT a.movie_id, a.day AS first_day, b.day AS last_day, lifetime,
         b.n_until - a.n_before AS n, b.stars_until - a.stars_before AS stars,
         lifetime * (b.n_until - a.n_before) - 2 * total * (date_diff('day', a.day, b.day) + 1) AS scaled
  FROM daily a JOIN daily b ON a.movie_id = b.movie_id AND a.day <= b.day JOIN movies m ON m.movie_id = a.movie_id
),
best AS (
  SELECT movie_id, arg_min(s, (-scaled, first_day, last_day)) AS s
  FROM (SELECT *, struct_pack(first_day, last_day, lifetime, n, stars, scaled) AS s FROM spans WHERE scaled > 0)
  GROUP BY movie_id
)
SELECT movie_id, s.first_day, s.last_day, CAST(s.n AS BIGINT) AS n_ratings,
       CAST(s.stars AS DOUBLE) / CAST(s.n AS DOUBLE) AS avg_rating, CAST(s.scaled AS DOUBLE) / s.lifetime AS excess
FROM best
