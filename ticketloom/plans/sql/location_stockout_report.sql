-- uses: equal_budget_stockouts
SELECT location_id, count(*) AS n_weeks, count(*) FILTER (naive_stock_out) AS naive_stock_outs,
       count(*) FILTER (ml_stock_out) AS ml_stock_outs,
       coalesce(fsum(weekly_sale_amount), 0) AS total_demand,
       coalesce(sum(weekly_sale_amount - naive_par) FILTER (naive_stock_out), 0) AS naive_unmet,
       coalesce(sum(weekly_sale_amount - ml_par) FILTER (ml_stock_out), 0) AS ml_unmet
FROM equal_budget_stockouts
GROUP BY location_id
