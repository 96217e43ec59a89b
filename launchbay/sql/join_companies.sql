-- Raw shuttle-review pairs joined to their company, before any null drop.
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
FROM shuttles s
JOIN reviews r ON s.id = r.shuttle_id
JOIN companies c ON s.company_id = c.id
