-- Per column of the cleaned shuttles x reviews x companies join (before the
-- null drop): joined rows, joined rows with a null in that column, share.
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
), j AS (
  SELECT s.*, r.*, c.*
  FROM cs s
  JOIN reviews r ON s.id = r.shuttle_id
  JOIN cc c ON s.company_id = c.id
), counts AS (
  SELECT count(*) AS joined_rows,
         count(*) FILTER (WHERE shuttle_location IS NULL) AS "shuttles.shuttle_location",
         count(*) FILTER (WHERE shuttle_type IS NULL) AS "shuttles.shuttle_type",
         count(*) FILTER (WHERE engine_type IS NULL) AS "shuttles.engine_type",
         count(*) FILTER (WHERE engine_vendor IS NULL) AS "shuttles.engine_vendor",
         count(*) FILTER (WHERE engines IS NULL) AS "shuttles.engines",
         count(*) FILTER (WHERE passenger_capacity IS NULL) AS "shuttles.passenger_capacity",
         count(*) FILTER (WHERE cancellation_policy IS NULL) AS "shuttles.cancellation_policy",
         count(*) FILTER (WHERE crew IS NULL) AS "shuttles.crew",
         count(*) FILTER (WHERE d_check_complete IS NULL) AS "shuttles.d_check_complete",
         count(*) FILTER (WHERE moon_clearance_complete IS NULL) AS "shuttles.moon_clearance_complete",
         count(*) FILTER (WHERE price IS NULL) AS "shuttles.price",
         count(*) FILTER (WHERE company_id IS NULL) AS "shuttles.company_id",
         count(*) FILTER (WHERE review_scores_rating IS NULL) AS "reviews.review_scores_rating",
         count(*) FILTER (WHERE review_scores_comfort IS NULL) AS "reviews.review_scores_comfort",
         count(*) FILTER (WHERE review_scores_amenities IS NULL) AS "reviews.review_scores_amenities",
         count(*) FILTER (WHERE review_scores_trip IS NULL) AS "reviews.review_scores_trip",
         count(*) FILTER (WHERE review_scores_crew IS NULL) AS "reviews.review_scores_crew",
         count(*) FILTER (WHERE review_scores_location IS NULL) AS "reviews.review_scores_location",
         count(*) FILTER (WHERE review_scores_price IS NULL) AS "reviews.review_scores_price",
         count(*) FILTER (WHERE number_of_reviews IS NULL) AS "reviews.number_of_reviews",
         count(*) FILTER (WHERE reviews_per_month IS NULL) AS "reviews.reviews_per_month",
         count(*) FILTER (WHERE company_rating IS NULL) AS "companies.company_rating",
         count(*) FILTER (WHERE company_location IS NULL) AS "companies.company_location",
         count(*) FILTER (WHERE total_fleet_count IS NULL) AS "companies.total_fleet_count",
         count(*) FILTER (WHERE iata_approved IS NULL) AS "companies.iata_approved"
  FROM j
), long AS (
  UNPIVOT counts ON COLUMNS(* EXCLUDE (joined_rows)) INTO NAME label VALUE null_rows
)
SELECT split_part(label, '.', 1) AS table_name,
       split_part(label, '.', 2) AS column_name,
       CAST(joined_rows AS BIGINT) AS joined_rows,
       CAST(null_rows AS BIGINT) AS null_rows,
       CASE WHEN joined_rows > 0 THEN null_rows / joined_rows END AS share
FROM long
