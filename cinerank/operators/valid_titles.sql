-- Catalogue rows whose title is not blank after trimming characters up to U+0020.
WITH titles AS (
  SELECT movie_id, year, title
  FROM movie_titles
  WHERE regexp_replace(title, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
)
SELECT * FROM titles
