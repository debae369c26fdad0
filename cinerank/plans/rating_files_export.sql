-- Rating lines per exported movie file: distinct valid ratings with trimmed dates, a missing one as
-- empty text, without those that a rating file can't carry.
SELECT movie_id, COUNT(*) AS n_lines
FROM (
  SELECT DISTINCT movie_id, customer_id, rating,
         regexp_replace(COALESCE(rating_date, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS rating_date
  FROM movie_ratings
  WHERE customer_id IS NOT NULL AND rating IS NOT NULL
)
WHERE movie_id <> -1 AND customer_id <> -1 AND rating <> -1
  AND NOT contains(rating_date, ',') AND NOT contains(rating_date, chr(10))
GROUP BY movie_id
