-- Raw shuttles inner-joined to their reviews, every multiplied match kept.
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
       r.reviews_per_month
FROM shuttles s
JOIN reviews r ON s.id = r.shuttle_id
