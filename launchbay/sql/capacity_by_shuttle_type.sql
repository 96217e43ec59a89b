-- Mean passenger capacity per exact shuttle type over every shuttles row.
SELECT shuttle_type, avg(passenger_capacity) AS passenger_capacity
FROM shuttles
GROUP BY shuttle_type
