-- uses: retailer_distances
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY round(distance, 9), neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM retailer_distances
WHERE neighbour_id <> location_id
QUALIFY neighbour_rank <= 20
