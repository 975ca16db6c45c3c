-- uses: draws_clean
WITH raw AS (
    SELECT *, coalesce(jackpot_exponent, 1) AS e,
           pow(if(jackpot_amount < 0, 0, jackpot_amount), e) AS power,
           greatest(jackpot_amount - lag(jackpot_amount) OVER draws, 0) AS growth
    FROM draws_clean JOIN game_settings USING (game_name)
    WINDOW draws AS (PARTITION BY game_name ORDER BY draw_date, sheet_row)
)
SELECT game_name, sheet_row, draw_date, if(isfinite(power), power, NULL) AS jackpot_power,
       growth AS jackpot_growth,
       if(isfinite(pow(growth, e)), pow(growth, e), NULL) AS jackpot_growth_power,
       if(use_prior_jackpot, coalesce(lag(jackpot_power) OVER draws, 0), 0) AS prior_jackpot_power,
       if(draw_days IS NULL OR list_contains(draw_days, isodow(draw_date) - 1), 1, 0) AS is_draw_day
FROM raw
WINDOW draws AS (PARTITION BY game_name ORDER BY draw_date, sheet_row)
