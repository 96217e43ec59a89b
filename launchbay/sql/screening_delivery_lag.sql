-- Delivered screening rows per UTC inspection day and whole days of delay,
-- with their share of the day's deliveries.
WITH g AS (
  SELECT CAST(timezone('UTC', screened_at) AS DATE) AS screened_day,
         CAST(floor((epoch_us(received_at) - epoch_us(screened_at)) / 86400000000) AS BIGINT)
           AS lag_days,
         count(*) AS screenings
  FROM screenings
  GROUP BY ALL
)
SELECT screened_day, lag_days, CAST(screenings AS BIGINT) AS screenings,
       screenings / sum(screenings) OVER (PARTITION BY screened_day) AS share
FROM g
