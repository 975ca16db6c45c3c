-- uses: retailer_profiles
WITH filled AS (
    SELECT location_id, coalesce(COLUMNS(* EXCLUDE location_id), 0) AS '\0' FROM retailer_profiles
), scaled AS (
    SELECT location_id,
           (COLUMNS(* EXCLUDE location_id) - favg(COLUMNS(* EXCLUDE location_id)) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE location_id)) OVER (), 0) AS '\0'
    FROM filled
)
SELECT location_id,
       if(abs(COLUMNS(* EXCLUDE location_id)) > 1e-9, COLUMNS(* EXCLUDE location_id), 0) AS '\0'
FROM scaled
