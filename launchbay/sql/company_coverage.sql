-- Per company id: company rows, listed, priced, complete and reviewed
-- shuttles, and model input rows (complete shuttle x complete review x
-- complete company matches).
WITH cc AS (
  SELECT id,
         (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS company_rating,
         company_location, total_fleet_count, (iata_approved = 't') AS iata_approved
  FROM companies WHERE id IS NOT NULL
), comp AS (
  SELECT id AS company_id, count(*) AS company_rows,
         count(*) FILTER (WHERE company_rating IS NOT NULL AND company_location IS NOT NULL
                          AND total_fleet_count IS NOT NULL AND iata_approved IS NOT NULL)
           AS complete_company_rows
  FROM cc GROUP BY id
), cs AS (
  SELECT id, company_id,
         TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) IS NOT NULL AS priced,
         (id IS NOT NULL AND shuttle_location IS NOT NULL AND shuttle_type IS NOT NULL
          AND engine_type IS NOT NULL AND engine_vendor IS NOT NULL AND engines IS NOT NULL
          AND passenger_capacity IS NOT NULL AND cancellation_policy IS NOT NULL
          AND crew IS NOT NULL AND d_check_complete IS NOT NULL
          AND moon_clearance_complete IS NOT NULL
          AND TRY_CAST(regexp_replace(regexp_replace(price, '\$', ''), ',', '') AS DOUBLE) IS NOT NULL)
           AS complete
  FROM shuttles WHERE company_id IS NOT NULL
), r AS (
  SELECT shuttle_id,
         count(*) AS reviews,
         count(*) FILTER (WHERE review_scores_rating IS NOT NULL AND review_scores_comfort IS NOT NULL
                          AND review_scores_amenities IS NOT NULL AND review_scores_trip IS NOT NULL
                          AND review_scores_crew IS NOT NULL AND review_scores_location IS NOT NULL
                          AND review_scores_price IS NOT NULL AND number_of_reviews IS NOT NULL
                          AND reviews_per_month IS NOT NULL) AS complete_reviews
  FROM reviews WHERE shuttle_id IS NOT NULL GROUP BY shuttle_id
), shut AS (
  SELECT cs.company_id,
         count(*) AS listed_shuttles,
         count(*) FILTER (WHERE cs.priced) AS priced_shuttles,
         count(*) FILTER (WHERE cs.complete) AS complete_shuttles,
         count(*) FILTER (WHERE r.reviews IS NOT NULL) AS reviewed_shuttles,
         sum(CASE WHEN cs.complete THEN coalesce(r.complete_reviews, 0) ELSE 0 END) AS pairs
  FROM cs LEFT JOIN r ON cs.id = r.shuttle_id
  GROUP BY cs.company_id
)
SELECT coalesce(comp.company_id, shut.company_id) AS company_id,
       CAST(coalesce(comp.company_rows, 0) AS BIGINT) AS company_rows,
       CAST(coalesce(comp.complete_company_rows, 0) AS BIGINT) AS complete_company_rows,
       CAST(coalesce(shut.listed_shuttles, 0) AS BIGINT) AS listed_shuttles,
       CAST(coalesce(shut.priced_shuttles, 0) AS BIGINT) AS priced_shuttles,
       CAST(coalesce(shut.complete_shuttles, 0) AS BIGINT) AS complete_shuttles,
       CAST(coalesce(shut.reviewed_shuttles, 0) AS BIGINT) AS reviewed_shuttles,
       CAST(coalesce(shut.pairs, 0) * coalesce(comp.complete_company_rows, 0) AS BIGINT)
         AS model_input_rows
FROM comp FULL OUTER JOIN shut ON comp.company_id = shut.company_id
