-- Dense 3 x 3 matrix over labels 0, 1 and the undecided forecast 2.
SELECT CAST(0 AS INTEGER) AS y_actual, CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 0) AS BIGINT) AS predicted_0, CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 1) AS BIGINT) AS predicted_1, CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 2) AS BIGINT) AS predicted_2
FROM screenings
UNION ALL
SELECT CAST(1 AS INTEGER) AS y_actual, CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 0) AS BIGINT) AS predicted_0, CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 1) AS BIGINT) AS predicted_1, CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 2) AS BIGINT) AS predicted_2
FROM screenings
UNION ALL
SELECT CAST(2 AS INTEGER) AS y_actual, CAST(count(*) FILTER (WHERE y_actual = 2 AND y_predicted = 0) AS BIGINT) AS predicted_0, CAST(count(*) FILTER (WHERE y_actual = 2 AND y_predicted = 1) AS BIGINT) AS predicted_1, CAST(count(*) FILTER (WHERE y_actual = 2 AND y_predicted = 2) AS BIGINT) AS predicted_2
FROM screenings
