-- Row counts at each stage of building the model input table.
WITH cs AS (
  SELECT id, shuttle_location, shuttle_type, engine_type, engine_vendor, engines,
         passenger_capacity, cancellation_policy, crew,
         (d_check_complete = 't') AS d_check_complete,
         (moon_clearance_complete = 't') AS moon_clearance_complete,
         TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) AS price,
         company_id
  FROM shuttles
), cc AS (
  SELECT id, (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS company_rating,
         company_location, total_fleet_count, (iata_approved = 't') AS iata_approved
  FROM companies
), sr AS (
  SELECT s.*, r.* EXCLUDE (shuttle_id) FROM cs s JOIN reviews r ON s.id = r.shuttle_id
), src AS (
  SELECT sr.*, c.* EXCLUDE (id) FROM sr JOIN cc c ON sr.company_id = c.id
)
SELECT 'companies' AS stage, CAST(count(*) AS BIGINT) AS rows FROM companies
UNION ALL SELECT 'shuttles', count(*) FROM shuttles
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'shuttles_reviews', count(*) FROM sr
UNION ALL SELECT 'with_companies', count(*) FROM src
UNION ALL SELECT 'complete', count(*) FROM src
  WHERE shuttle_location IS NOT NULL AND shuttle_type IS NOT NULL AND engine_type IS NOT NULL
    AND engine_vendor IS NOT NULL AND engines IS NOT NULL AND passenger_capacity IS NOT NULL
    AND cancellation_policy IS NOT NULL AND crew IS NOT NULL AND d_check_complete IS NOT NULL
    AND moon_clearance_complete IS NOT NULL AND price IS NOT NULL AND company_id IS NOT NULL
    AND review_scores_rating IS NOT NULL AND review_scores_comfort IS NOT NULL
    AND review_scores_amenities IS NOT NULL AND review_scores_trip IS NOT NULL
    AND review_scores_crew IS NOT NULL AND review_scores_location IS NOT NULL
    AND review_scores_price IS NOT NULL AND number_of_reviews IS NOT NULL
    AND reviews_per_month IS NOT NULL AND company_rating IS NOT NULL
    AND company_location IS NOT NULL AND total_fleet_count IS NOT NULL AND iata_approved IS NOT NULL
UNION ALL SELECT 'orphan_reviews', count(*) FROM reviews r
  WHERE r.shuttle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shuttles s WHERE s.id = r.shuttle_id)
UNION ALL SELECT 'null_key_reviews', count(*) FROM reviews WHERE shuttle_id IS NULL
