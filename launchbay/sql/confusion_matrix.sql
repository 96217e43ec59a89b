-- Dense 2 x 2 matrix of screening results; every delivery counts.
SELECT CAST(0 AS INTEGER) AS y_actual, CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 0) AS BIGINT) AS predicted_0, CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 1) AS BIGINT) AS predicted_1
FROM screenings
UNION ALL
SELECT CAST(1 AS INTEGER) AS y_actual, CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 0) AS BIGINT) AS predicted_0, CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 1) AS BIGINT) AS predicted_1
FROM screenings
