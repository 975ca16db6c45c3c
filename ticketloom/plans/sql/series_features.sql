-- uses: feature_series
-- The 25 draw features, built from each series alone.
WITH raw AS (
    SELECT *, isodow(draw_date) - 1 AS weekday, coalesce(jackpot_exponent, 1) AS e,
           list(draw_sales) OVER (draws ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS past,
           lag(jackpot_amount) OVER draws AS previous,
           quantile_cont(jackpot_amount, 0.9)
               OVER (PARTITION BY purpose, part, split, game_name) AS large
    FROM feature_series JOIN game_settings USING (game_name)
    WINDOW draws AS (PARTITION BY purpose, part, split, game_name ORDER BY draw_date, sheet_row)
), powers AS (
    SELECT *, pow(if(jackpot_amount < 0, 0, jackpot_amount), e) AS own,
           pow(greatest(jackpot_amount - previous, 0), e) AS growth,
           pow(if(previous < 0, 0, previous), e) AS prior
    FROM raw
    WHERE wanted
)
SELECT purpose, part, game_name, sheet_row, draw_date, split,
       coalesce(isfinite(own) AND isfinite(growth) AND len(past) = 14, false) AS is_complete,
       draw_sales,
       (weekday = 1)::DOUBLE AS dow_1, (weekday = 2)::DOUBLE AS dow_2,
       (weekday = 3)::DOUBLE AS dow_3, (weekday = 4)::DOUBLE AS dow_4,
       (weekday = 5)::DOUBLE AS dow_5, (weekday = 6)::DOUBLE AS dow_6,
       month(draw_date)::DOUBLE AS month, quarter(draw_date)::DOUBLE AS quarter,
       year(draw_date + INTERVAL 6 MONTH)::DOUBLE AS fiscal_year,
       weekofyear(draw_date)::DOUBLE AS week_of_year, (weekday >= 5)::DOUBLE AS is_weekend,
       if(draw_days IS NULL OR list_contains(draw_days, weekday), 1, 0)::DOUBLE AS is_draw_day,
       if(isfinite(own), own, NULL) AS jackpot_power,
       if(isfinite(growth), growth, NULL) AS jackpot_growth_power,
       if(jackpot_amount >= large - 1e-14 * abs(large), 1, 0)::DOUBLE AS is_large_jackpot,
       if(use_prior_jackpot AND isfinite(prior), prior, 0) AS prior_jackpot_power,
       past[-1] AS sales_lag_1, past[-2] AS sales_lag_2, past[-3] AS sales_lag_3,
       past[-7] AS sales_lag_7, past[-14] AS sales_lag_14,
       if(len(past) >= 3, list_avg(past[-3:]), NULL) AS sales_roll_3,
       if(len(past) >= 7, list_avg(past[-7:]), NULL) AS sales_roll_7,
       if(len(past) >= 14, list_avg(past), NULL) AS sales_roll_14,
       sales_roll_7 - sales_roll_14 AS sales_trend
FROM powers
