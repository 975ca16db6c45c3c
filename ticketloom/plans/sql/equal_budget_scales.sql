-- uses: system_series, naive_location_forecast, allocate_forecast
-- The held-out location-weeks with both forecasts, the budget and each policy's scale.
SELECT location_id, week_index, weekly_sale_amount, naive_forecast, location_forecast,
       1.1 * coalesce(fsum(weekly_sale_amount) OVER (), 0) AS budget,
       budget / nullif(fsum(naive_forecast) OVER (), 0) AS naive_scale,
       budget / nullif(fsum(location_forecast) OVER (), 0) AS ml_scale
FROM naive_location_forecast JOIN allocate_forecast USING (location_id, week_index)
WHERE naive_forecast IS NOT NULL AND week_index > (SELECT max(week_index) - 52 FROM system_series)
