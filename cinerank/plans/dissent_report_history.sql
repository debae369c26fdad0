-- The dissenter report (R=10, M=3, U=25) after each landing day. A rating counts from the day on which
-- a file first gives it, a stored one from the start.
WITH headers AS (
  SELECT file_path, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, content,
         strpos(content, ':') > 0 AS has_colon,
         CASE WHEN strpos(content, ':') > 0
                   AND regexp_full_match(substr(content, 1, strpos(content, ':') - 1), '[+-]?[0-9]+')
              THEN NULLIF(TRY_CAST(substr(content, 1, strpos(content, ':') - 1) AS BIGINT), -1)
         END AS movie_id,
         rtrim(CASE WHEN strpos(content, chr(10)) > 0
                    THEN substr(content, strpos(content, chr(10)) + 1) ELSE '' END, chr(10)) AS body
  FROM rating_files
),
pieces AS (
  SELECT file_path, movie_id,
         CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, chr(10)) END AS parts
  FROM headers WHERE movie_id IS NOT NULL
),
lines AS (
  SELECT file_path, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, movie_id, unnest(parts) AS line
  FROM pieces
),
fields AS (
  SELECT file_path, line_no, movie_id, line,
         string_split(regexp_replace(line, ',+\z', ''), ',') AS f
  FROM lines
),
typed AS (
  SELECT file_path, line_no, movie_id, line, len(f) = 3 AS three,
         regexp_replace(f[1], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS c_text,
         regexp_replace(f[2], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS r_text,
         regexp_replace(f[3], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS rating_date
  FROM fields
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(c_text, '[+-]?[0-9]+') THEN NULLIF(TRY_CAST(c_text AS BIGINT), -1) END AS customer_id,
         CASE WHEN regexp_full_match(r_text, '[+-]?[0-9]+') THEN NULLIF(TRY_CAST(r_text AS INTEGER), -1) END AS rating
  FROM typed
),
landed AS (
  SELECT movie_id, customer_id, rating, rating_date, landing_day
  FROM parsed JOIN (SELECT file_path, landing_day FROM headers) USING (file_path)
  WHERE three AND customer_id IS NOT NULL AND rating IS NOT NULL
),
dated AS (
  SELECT movie_id, customer_id, rating, rating_date, MIN(landing_day) AS since
  FROM (
    SELECT * FROM landed
    UNION ALL
    SELECT movie_id, customer_id, rating, rating_date, DATE '0001-01-01' FROM movie_ratings
    WHERE customer_id IS NOT NULL AND rating IS NOT NULL
  )
  GROUP BY ALL
),
days AS (SELECT DISTINCT landing_day AS day FROM headers),
valid AS (SELECT day, movie_id, customer_id, rating, rating_date FROM dated JOIN days ON since <= day),
titles AS (
  SELECT movie_id, year, title
  FROM movie_titles
  WHERE regexp_replace(title, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
),
stats AS (
  SELECT day, movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM valid GROUP BY day, movie_id
),
top AS (
  SELECT s.day, s.movie_id
  FROM stats s JOIN titles t ON s.movie_id = t.movie_id
  WHERE s.n_ratings >= 10
  QUALIFY row_number() OVER (
    PARTITION BY s.day ORDER BY s.avg_rating DESC, t.year ASC NULLS FIRST, t.title DESC, s.movie_id) <= 3
),
coverage AS (
  SELECT day, customer_id, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM valid SEMI JOIN top USING (day, movie_id)
  GROUP BY day, customer_id HAVING COUNT(*) = 3
),
dissenters AS (
  SELECT day, customer_id FROM coverage
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY avg_rating, customer_id) <= 25
)
SELECT v.day AS landing_day, v.customer_id, t.title, t.year, v.rating_date
FROM valid v SEMI JOIN dissenters d ON v.day = d.day AND v.customer_id = d.customer_id
JOIN titles t ON v.movie_id = t.movie_id
QUALIFY row_number() OVER (
  PARTITION BY v.day, v.customer_id
  ORDER BY v.rating DESC, t.year ASC NULLS FIRST, t.title DESC, v.movie_id, v.rating_date ASC NULLS FIRST) = 1
