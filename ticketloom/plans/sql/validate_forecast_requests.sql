-- Each request once, with defaults and a status.
WITH filled AS (
    SELECT DISTINCT request_id, game_name, coalesce(horizon_days, 7) AS horizon_days,
           coalesce(jackpot_amount, 0) AS jackpot
    FROM forecast_requests
)
SELECT request_id, game_name, horizon_days, if(isfinite(jackpot), jackpot, NULL) AS jackpot_amount,
       CASE WHEN game_name IS NULL OR horizon_days NOT BETWEEN 1 AND 30
                 OR jackpot < 0 OR NOT isfinite(jackpot) THEN 'invalid'
            WHEN game_name IN (SELECT game_name FROM game_settings) THEN 'ok'
            ELSE 'unknown_game' END AS status
FROM filled
