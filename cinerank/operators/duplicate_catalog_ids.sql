-- Movie ids with two or more valid catalogue rows; versions count a NULL year as one value.
WITH titles AS (
  SELECT movie_id, year, title
  FROM movie_titles
  WHERE regexp_replace(title, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
)
SELECT movie_id, COUNT(*) AS n_rows, COUNT(DISTINCT (year, title)) AS n_versions
FROM titles GROUP BY movie_id HAVING COUNT(*) >= 2
