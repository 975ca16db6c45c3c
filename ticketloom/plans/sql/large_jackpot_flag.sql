-- uses: draws_clean
-- Interpolating between two equal jackpots can overshoot them by a rounding error.
SELECT game_name, sheet_row, draw_date, jackpot_amount,
       quantile_cont(jackpot_amount, 0.9) OVER (PARTITION BY game_name) AS large_threshold,
       if(jackpot_amount >= large_threshold - 1e-14 * abs(large_threshold), 1, 0)
           AS is_large_jackpot
FROM draws_clean
