-- uses: location_panel, naive_location_forecast
SELECT p.*,
       coalesce(naive_forecast / nullif(sum(naive_forecast) OVER (PARTITION BY week_index), 0), 0)
           AS share
FROM location_panel p JOIN naive_location_forecast USING (location_id, week_index)
