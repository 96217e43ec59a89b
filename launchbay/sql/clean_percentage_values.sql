-- Each distinct raw rating text, the fraction it cleans to, and its row count.
SELECT company_rating AS raw_value, (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM companies
GROUP BY company_rating
