-- uses: series_features
SELECT part AS request_id, draw_date AS forecast_date, game_name,
       coalesce(COLUMNS(* EXCLUDE (purpose, part, game_name, sheet_row, draw_date, split,
                                   is_complete, draw_sales)), 0) AS '\0'
FROM series_features
WHERE purpose = 'scenario'
