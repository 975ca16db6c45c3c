-- uses: location_shares, system_features
SELECT location_id, week_index, share, sales_roll_4 AS predicted_system_sales,
       share * sales_roll_4 AS location_forecast
FROM location_shares JOIN system_features USING (week_index)
WHERE sales_roll_4 IS NOT NULL
