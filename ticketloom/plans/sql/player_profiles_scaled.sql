-- uses: player_profiles
WITH filled AS (
    SELECT player_id, coalesce(COLUMNS(* EXCLUDE player_id), 0) AS '\0' FROM player_profiles
), scaled AS (
    SELECT player_id,
           (COLUMNS(* EXCLUDE player_id) - favg(COLUMNS(* EXCLUDE player_id)) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE player_id)) OVER (), 0) AS '\0'
    FROM filled
)
SELECT player_id,
       if(abs(COLUMNS(* EXCLUDE player_id)) > 1e-9, COLUMNS(* EXCLUDE player_id), 0) AS '\0'
FROM scaled
