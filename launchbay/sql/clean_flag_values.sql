-- Each distinct raw flag text per flag column, its boolean and row count.
SELECT column_name, raw_value, (raw_value = 't') AS flag, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT 'companies.iata_approved' AS column_name, iata_approved AS raw_value FROM companies
  UNION ALL
  SELECT 'shuttles.d_check_complete', d_check_complete FROM shuttles
  UNION ALL
  SELECT 'shuttles.moon_clearance_complete', moon_clearance_complete FROM shuttles
) t
GROUP BY column_name, raw_value
