-- Body lines of rating files with a usable header, numbered from 1.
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
)
SELECT * FROM lines
