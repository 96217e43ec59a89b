-- Every shuttles row, check flags to boolean, money price to a number.
SELECT id, shuttle_location, shuttle_type, engine_type, engine_vendor, engines,
         passenger_capacity, cancellation_policy, crew,
         (d_check_complete = 't') AS d_check_complete,
         (moon_clearance_complete = 't') AS moon_clearance_complete,
         TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS price,
         company_id
  FROM shuttles
