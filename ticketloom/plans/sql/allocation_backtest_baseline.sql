-- uses: equal_budget_scales, equal_budget_stockouts, system_features
WITH totals AS (
    SELECT count(*) AS n, max(budget) AS budget, max(naive_scale) AS naive_scale,
           max(ml_scale) AS ml_scale, avg(naive_stock_out::INT) AS naive,
           avg(ml_stock_out::INT) AS ml
    FROM equal_budget_scales JOIN equal_budget_stockouts USING (location_id, week_index)
), error AS (
    SELECT avg(abs(system_sales - sales_roll_4) / greatest(abs(system_sales), 2 ** -52)) AS mape
    FROM system_features
    WHERE week_index >= 13 AND week_index > (SELECT max(week_index) - 52 FROM system_features)
)
SELECT n AS n_location_weeks, 52 AS test_weeks, round_even(budget, 2) AS total_budget,
       round_even(naive, 4) AS naive_stock_out_rate, round_even(ml, 4) AS ml_stock_out_rate,
       round_even(if(naive = 0, 0, 100 * (naive - ml) / naive), 2) AS stock_out_reduction_pct,
       round_even(ml_scale, 4) AS ml_scale_factor, round_even(naive_scale, 4) AS naive_scale_factor,
       if(n > 0, (SELECT round_even(mape, 4) FROM error), NULL) AS system_mape
FROM totals
