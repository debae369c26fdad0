-- Rating files that landed more than 7 days after the last date among their folders.
WITH folders AS (
  SELECT file_path, landed_at, list_filter(
           list_transform(string_split(file_path, '/')[:-2],
             lambda f: CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f AS DATE) END),
           lambda d: d IS NOT NULL) AS dates
  FROM rating_files
),
delays AS (
  SELECT file_path, dates[-1] AS expected_date, landed_at AT TIME ZONE 'UTC' AS landed_at,
         CAST(date_diff('day', dates[-1], CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay_days
  FROM folders
)
SELECT file_path, expected_date, landed_at, delay_days FROM delays WHERE delay_days > 7
