-- Prices with the first '$' and every ',' removed, per shuttles row.
SELECT id, price, TRY_CAST(replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS value
FROM shuttles
