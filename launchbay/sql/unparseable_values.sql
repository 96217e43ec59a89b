-- Raw rating and price texts that are present but fail to clean, with their
-- rows and the sorted distinct ids holding them.
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), []::BIGINT[]) AS ids
FROM (
  SELECT 'company_rating' AS column_name, company_rating AS raw_value, id FROM companies
  WHERE company_rating IS NOT NULL AND (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) IS NULL
  UNION ALL
  SELECT 'price', price, id FROM shuttles
  WHERE price IS NOT NULL AND TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) IS NULL
) t
GROUP BY column_name, raw_value
