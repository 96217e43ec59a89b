-- Screening results per (actual, predicted) pair; the count skips null forecasts.
SELECT y_actual, y_predicted, CAST(count(y_predicted) AS BIGINT) AS count
FROM screenings
GROUP BY y_actual, y_predicted
ORDER BY y_actual ASC NULLS FIRST, y_predicted ASC NULLS FIRST
