-- uses: location_panel, system_features
WITH grid AS (
    SELECT *, unnest([100, 110, 120]) AS budget_pct
    FROM (SELECT *, unnest([4, 13, 26]) AS window_weeks
          FROM (SELECT unnest([26, 52]) AS test_weeks))
), means AS (
    SELECT *, avg(weekly_sale_amount) OVER (
                  PARTITION BY window_weeks, location_id ORDER BY week_index
                  ROWS BETWEEN window_weeks PRECEDING AND 1 PRECEDING) AS naive
    FROM (SELECT *, unnest([4, 13, 26]) AS window_weeks FROM location_panel)
), forecasts AS (
    SELECT window_weeks, week_index, weekly_sale_amount AS demand, naive,
           sales_roll_4 * coalesce(
               naive / nullif(sum(naive) OVER (PARTITION BY window_weeks, week_index), 0), 0) AS ml
    FROM means JOIN system_features USING (week_index)
), scaled AS (
    SELECT *, budget_pct / 100 * coalesce(fsum(demand) OVER setting, 0) AS budget,
           naive * budget / nullif(fsum(naive) OVER setting, 0) AS naive_par,
           ml * budget / nullif(fsum(ml) OVER setting, 0) AS ml_par
    FROM grid JOIN forecasts USING (window_weeks)
    WHERE naive IS NOT NULL AND ml IS NOT NULL
      AND week_index > (SELECT max(week_index) FROM system_features) - test_weeks
    WINDOW setting AS (PARTITION BY test_weeks, window_weeks, budget_pct)
)
SELECT test_weeks, window_weeks, budget_pct, count(naive) AS n_location_weeks,
       count(*) FILTER (demand > naive_par) AS naive_stock_outs,
       count(*) FILTER (demand > ml_par) AS ml_stock_outs, max(budget) AS total_budget,
       naive_stock_outs / nullif(n_location_weeks, 0) AS naive_stock_out_rate,
       ml_stock_outs / nullif(n_location_weeks, 0) AS ml_stock_out_rate
FROM grid LEFT JOIN scaled USING (test_weeks, window_weeks, budget_pct)
GROUP BY test_weeks, window_weeks, budget_pct
