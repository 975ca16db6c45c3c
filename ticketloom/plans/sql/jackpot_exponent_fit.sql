-- uses: draws_clean
WITH logs AS (
    SELECT game_name, ln(draw_sales) AS y, ln(jackpot_amount) AS x
    FROM draws_clean
    WHERE draw_sales > 0 AND jackpot_amount > 0
)
SELECT game_name, count(x) AS n_draws,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS fitted_exponent,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS log_intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared,
       coalesce(jackpot_exponent, 1) AS configured_exponent
FROM game_settings LEFT JOIN logs USING (game_name)
GROUP BY game_name, jackpot_exponent
