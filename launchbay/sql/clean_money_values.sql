-- Each distinct raw price text, the number it cleans to, and its row count.
SELECT price AS raw_value, TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS rows
FROM shuttles
GROUP BY price
