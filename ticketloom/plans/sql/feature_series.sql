-- uses: draws_clean, expanding_folds, validate_forecast_requests
-- Every series that features are built from on its own. Rows that aren't `wanted` only lead in.
WITH splits AS (
    SELECT 'fold' AS purpose, fold AS part, split, d.*
    FROM expanding_folds JOIN draws_clean d USING (game_name, sheet_row)
    UNION ALL
    SELECT 'holdout', 0,
           if(draw_date > max(draw_date) OVER (PARTITION BY game_name) - 90, 'test', 'train'), *
    FROM draws_clean
), scenarios AS (
    SELECT request_id, game_name, horizon_days, jackpot_amount, last_date
    FROM validate_forecast_requests
    JOIN (SELECT game_name, max(draw_date) AS last_date FROM draws_clean GROUP BY 1)
        USING (game_name)
    WHERE status = 'ok'
)
SELECT *, true AS wanted FROM splits
UNION ALL (
    SELECT * REPLACE ('test' AS split), false FROM splits WHERE splits.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY purpose, part, game_name
                               ORDER BY draw_date DESC, sheet_row DESC) <= 14
)
UNION ALL
SELECT 'history', 0, '', *, true FROM draws_clean
UNION ALL (
    SELECT 'scenario', request_id, '', d.*, false
    FROM scenarios JOIN draws_clean d USING (game_name)
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY draw_date DESC, sheet_row DESC) <= 30
)
UNION ALL
SELECT 'scenario', request_id, '', game_name, 0,
       last_date + unnest(generate_series(1, horizon_days))::INT, 0, jackpot_amount, true
FROM scenarios
