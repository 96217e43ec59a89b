-- Every companies row, approval flag to boolean, percent rating to a fraction.
SELECT id, (TRY_CAST(regexp_replace(company_rating, '%', '') AS DOUBLE) / 100) AS company_rating, company_location,
         total_fleet_count, (iata_approved = 't') AS iata_approved
FROM companies
