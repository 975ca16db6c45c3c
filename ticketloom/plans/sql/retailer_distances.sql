-- uses: retailer_profiles_scaled
-- Brute force: the distance of every retailer to every retailer, itself included.
WITH points AS (
    SELECT location_id, list_value(*COLUMNS(* EXCLUDE location_id)) AS vector
    FROM retailer_profiles_scaled
)
SELECT a.location_id, b.location_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
FROM points a, points b
