-- uses: location_panel
SELECT location_id, week_index, weekly_sale_amount,
       avg(weekly_sale_amount) OVER (PARTITION BY location_id ORDER BY week_index
                                     ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS naive_forecast
FROM location_panel
