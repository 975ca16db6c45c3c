-- uses: equal_budget_scales
SELECT location_id, week_index, weekly_sale_amount,
       naive_forecast * naive_scale AS naive_par, location_forecast * ml_scale AS ml_par,
       coalesce(weekly_sale_amount > naive_par, false) AS naive_stock_out,
       coalesce(weekly_sale_amount > ml_par, false) AS ml_stock_out
FROM equal_budget_scales
