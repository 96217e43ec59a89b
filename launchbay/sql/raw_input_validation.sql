-- Rows, null texts and texts that fail to clean, per cleaned raw column.
SELECT 'companies' AS table_name, 'company_rating' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE company_rating IS NULL) AS BIGINT) AS null_raw,
       CAST(count(*) FILTER (WHERE company_rating IS NOT NULL AND (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) IS NULL) AS BIGINT) AS unparsed
FROM companies
UNION ALL
SELECT 'companies', 'iata_approved', count(*),
       count(*) FILTER (WHERE iata_approved IS NULL),
       count(*) FILTER (WHERE iata_approved IS NOT NULL AND iata_approved NOT IN ('t', 'f'))
FROM companies
UNION ALL
SELECT 'shuttles', 'd_check_complete', count(*),
       count(*) FILTER (WHERE d_check_complete IS NULL),
       count(*) FILTER (WHERE d_check_complete IS NOT NULL AND d_check_complete NOT IN ('t', 'f'))
FROM shuttles
UNION ALL
SELECT 'shuttles', 'moon_clearance_complete', count(*),
       count(*) FILTER (WHERE moon_clearance_complete IS NULL),
       count(*) FILTER (WHERE moon_clearance_complete IS NOT NULL AND moon_clearance_complete NOT IN ('t', 'f'))
FROM shuttles
UNION ALL
SELECT 'shuttles', 'price', count(*),
       count(*) FILTER (WHERE price IS NULL),
       count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) IS NULL)
FROM shuttles
