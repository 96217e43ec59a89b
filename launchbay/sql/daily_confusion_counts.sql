-- Per UTC inspection day, the four confusion cells of distinct screenings.
WITH d AS (
  SELECT DISTINCT screening_id, CAST(timezone('UTC', screened_at) AS DATE) AS day,
         y_actual, y_predicted
  FROM screenings
  WHERE y_actual IN (0, 1) AND y_predicted IN (0, 1)
), g AS (
  SELECT day,
         CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 0) AS BIGINT) AS c00,
         CAST(count(*) FILTER (WHERE y_actual = 0 AND y_predicted = 1) AS BIGINT) AS c01,
         CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 0) AS BIGINT) AS c10,
         CAST(count(*) FILTER (WHERE y_actual = 1 AND y_predicted = 1) AS BIGINT) AS c11
  FROM d
  GROUP BY day
)
SELECT day, CAST(0 AS INTEGER) AS y_actual, CAST(0 AS INTEGER) AS y_predicted, c00 AS count FROM g
UNION ALL
SELECT day, 0, 1, c01 FROM g
UNION ALL
SELECT day, 1, 0, c10 FROM g
UNION ALL
SELECT day, 1, 1, c11 FROM g
