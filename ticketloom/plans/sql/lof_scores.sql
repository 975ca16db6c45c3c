-- uses: retailer_neighbours
WITH k_distances AS (
    SELECT location_id AS neighbour_id, arg_max(distance, neighbour_rank) AS k_distance
    FROM retailer_neighbours
    GROUP BY location_id
), densities AS (
    SELECT location_id, 1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density
    FROM retailer_neighbours JOIN k_distances USING (neighbour_id)
    GROUP BY location_id
), factors AS (
    SELECT n.location_id, avg(other.density) / max(own.density) AS f
    FROM retailer_neighbours n
    JOIN densities own ON own.location_id = n.location_id
    JOIN densities other ON other.location_id = n.neighbour_id
    GROUP BY n.location_id
)
SELECT location_id, f AS outlier_factor,
       (f - min(f) OVER ()) / (max(f) OVER () - min(f) OVER () + 1e-9) AS anomaly_score,
       anomaly_score >= 0.6 AS is_flagged
FROM factors
