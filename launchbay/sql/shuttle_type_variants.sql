-- Raw shuttle type spellings with their normalised form (white-space runs
-- made one space, trimmed, lower-cased), rows, and spellings per form.
WITH s AS (
  SELECT shuttle_type AS raw_type, CAST(count(*) AS BIGINT) AS rows
  FROM shuttles GROUP BY shuttle_type
), n AS (
  SELECT lower(trim(regexp_replace(raw_type, '[ \t\n\r\f]+', ' ', 'g'))) AS normalised_type,
         raw_type, rows
  FROM s
)
SELECT normalised_type, raw_type, rows,
       CAST(count(*) OVER (PARTITION BY normalised_type) AS BIGINT) AS spellings
FROM n
