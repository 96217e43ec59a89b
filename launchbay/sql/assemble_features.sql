-- The seven price features as doubles and the price, per model input row.
WITH cs AS (
  SELECT id, shuttle_location, shuttle_type, engine_type, engine_vendor, engines,
         passenger_capacity, cancellation_policy, crew,
         (d_check_complete = 't') AS d_check_complete,
         (moon_clearance_complete = 't') AS moon_clearance_complete,
         TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS price,
         company_id
  FROM shuttles
), cc AS (
  SELECT id, (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS company_rating, company_location,
         total_fleet_count, (iata_approved = 't') AS iata_approved
  FROM companies
), mi AS (
SELECT s.shuttle_location,
       s.shuttle_type,
       s.engine_type,
       s.engine_vendor,
       s.engines,
       s.passenger_capacity,
       s.cancellation_policy,
       s.crew,
       s.d_check_complete,
       s.moon_clearance_complete,
       s.price,
       s.company_id,
       r.review_scores_rating,
       r.review_scores_comfort,
       r.review_scores_amenities,
       r.review_scores_trip,
       r.review_scores_crew,
       r.review_scores_location,
       r.review_scores_price,
       r.number_of_reviews,
       r.reviews_per_month,
       c.company_rating,
       c.company_location,
       c.total_fleet_count,
       c.iata_approved
FROM cs s
JOIN reviews r ON s.id = r.shuttle_id
JOIN cc c ON s.company_id = c.id
WHERE s.shuttle_location IS NOT NULL
  AND s.shuttle_type IS NOT NULL
  AND s.engine_type IS NOT NULL
  AND s.engine_vendor IS NOT NULL
  AND s.engines IS NOT NULL
  AND s.passenger_capacity IS NOT NULL
  AND s.cancellation_policy IS NOT NULL
  AND s.crew IS NOT NULL
  AND s.d_check_complete IS NOT NULL
  AND s.moon_clearance_complete IS NOT NULL
  AND s.price IS NOT NULL
  AND s.company_id IS NOT NULL
  AND r.review_scores_rating IS NOT NULL
  AND r.review_scores_comfort IS NOT NULL
  AND r.review_scores_amenities IS NOT NULL
  AND r.review_scores_trip IS NOT NULL
  AND r.review_scores_crew IS NOT NULL
  AND r.review_scores_location IS NOT NULL
  AND r.review_scores_price IS NOT NULL
  AND r.number_of_reviews IS NOT NULL
  AND r.reviews_per_month IS NOT NULL
  AND c.company_rating IS NOT NULL
  AND c.company_location IS NOT NULL
  AND c.total_fleet_count IS NOT NULL
  AND c.iata_approved IS NOT NULL
)
SELECT CAST(engines AS DOUBLE) AS engines,
       CAST(passenger_capacity AS DOUBLE) AS passenger_capacity,
       CAST(crew AS DOUBLE) AS crew,
       CAST(d_check_complete AS DOUBLE) AS d_check_complete,
       CAST(iata_approved AS DOUBLE) AS iata_approved,
       CAST(company_rating AS DOUBLE) AS company_rating,
       CAST(review_scores_rating AS DOUBLE) AS review_scores_rating,
       price
FROM mi
