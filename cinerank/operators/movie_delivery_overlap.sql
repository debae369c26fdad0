-- Per movie, its rating lines and those whose rating an earlier file of the movie gives already.
WITH headers AS (
  SELECT file_path, content,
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
valid AS (
  SELECT p.movie_id, p.customer_id, p.rating, p.rating_date,
         dense_rank() OVER (PARTITION BY p.movie_id, p.customer_id, p.rating, p.rating_date
                            ORDER BY r.landed_at, r.file_path) AS nth_file
  FROM parsed p JOIN rating_files r USING (file_path)
  WHERE p.three AND p.customer_id IS NOT NULL AND p.rating IS NOT NULL
)
SELECT movie_id, COUNT(*) AS n_lines, COUNT(*) FILTER (nth_file > 1) AS n_repeated
FROM valid GROUP BY movie_id
