-- The capacity report as one row of aligned lists, types in code-point order,
-- the null type first.
WITH g AS (
  SELECT shuttle_type, avg(passenger_capacity) AS passenger_capacity
  FROM shuttles GROUP BY shuttle_type
)
SELECT list(shuttle_type ORDER BY shuttle_type ASC NULLS FIRST) AS x,
       list(passenger_capacity ORDER BY shuttle_type ASC NULLS FIRST) AS y
FROM g
