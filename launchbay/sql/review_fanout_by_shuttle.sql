-- Reviews, matching shuttle rows and join rows per reviewed shuttle id.
WITH r AS (
  SELECT shuttle_id, count(*) AS reviews FROM reviews WHERE shuttle_id IS NOT NULL GROUP BY shuttle_id
), s AS (
  SELECT id, count(*) AS shuttle_rows FROM shuttles WHERE id IS NOT NULL GROUP BY id
)
SELECT r.shuttle_id, CAST(r.reviews AS BIGINT) AS reviews,
       CAST(coalesce(s.shuttle_rows, 0) AS BIGINT) AS shuttle_rows,
       CAST(r.reviews * coalesce(s.shuttle_rows, 0) AS BIGINT) AS join_rows
FROM r LEFT JOIN s ON r.shuttle_id = s.id
