-- Per company id: model input rows with prices read after dropping the
-- first '$' and the first ',' (before) or every ',' (after), and the rows
-- the second rule adds and removes, comparing rows as multisets.
WITH cs AS (
  SELECT id, shuttle_location, shuttle_type, engine_type, engine_vendor, engines,
         passenger_capacity, cancellation_policy, crew,
         (d_check_complete = 't') AS d_check_complete,
         (moon_clearance_complete = 't') AS moon_clearance_complete,
         TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS price_first,
         TRY_CAST(replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS price_every,
         company_id
  FROM shuttles
), cc AS (
  SELECT id, (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS company_rating,
         company_location, total_fleet_count, (iata_approved = 't') AS iata_approved
  FROM companies
), j AS (
  SELECT s.*, r.* EXCLUDE (shuttle_id), c.* EXCLUDE (id)
  FROM cs s
  JOIN reviews r ON s.id = r.shuttle_id
  JOIN cc c ON s.company_id = c.id
  WHERE s.shuttle_location IS NOT NULL AND s.shuttle_type IS NOT NULL
    AND s.engine_type IS NOT NULL AND s.engine_vendor IS NOT NULL AND s.engines IS NOT NULL
    AND s.passenger_capacity IS NOT NULL AND s.cancellation_policy IS NOT NULL
    AND s.crew IS NOT NULL AND s.d_check_complete IS NOT NULL
    AND s.moon_clearance_complete IS NOT NULL AND s.company_id IS NOT NULL
    AND r.review_scores_rating IS NOT NULL AND r.review_scores_comfort IS NOT NULL
    AND r.review_scores_amenities IS NOT NULL AND r.review_scores_trip IS NOT NULL
    AND r.review_scores_crew IS NOT NULL AND r.review_scores_location IS NOT NULL
    AND r.review_scores_price IS NOT NULL AND r.number_of_reviews IS NOT NULL
    AND r.reviews_per_month IS NOT NULL AND c.company_rating IS NOT NULL
    AND c.company_location IS NOT NULL AND c.total_fleet_count IS NOT NULL
    AND c.iata_approved IS NOT NULL
), tagged AS (
  SELECT 'before' AS side, * EXCLUDE (id, price_first, price_every), price_first AS price
  FROM j WHERE price_first IS NOT NULL
  UNION ALL
  SELECT 'after' AS side, * EXCLUDE (id, price_first, price_every), price_every AS price
  FROM j WHERE price_every IS NOT NULL
), per_row AS (
  SELECT company_id,
         count(*) FILTER (WHERE side = 'before') AS nb,
         count(*) FILTER (WHERE side = 'after') AS na
  FROM tagged
  GROUP BY shuttle_location, shuttle_type, engine_type, engine_vendor, engines,
           passenger_capacity, cancellation_policy, crew, d_check_complete,
           moon_clearance_complete, price, company_id, review_scores_rating,
           review_scores_comfort, review_scores_amenities, review_scores_trip,
           review_scores_crew, review_scores_location, review_scores_price,
           number_of_reviews, reviews_per_month, company_rating, company_location,
           total_fleet_count, iata_approved
)
SELECT company_id,
       CAST(sum(nb) AS BIGINT) AS rows_before,
       CAST(sum(na) AS BIGINT) AS rows_after,
       CAST(sum(greatest(na - nb, 0)) AS BIGINT) AS rows_added,
       CAST(sum(greatest(nb - na, 0)) AS BIGINT) AS rows_removed
FROM per_row
GROUP BY company_id
