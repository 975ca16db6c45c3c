-- uses: system_series
SELECT location_id, week_index, fiscal_year, fiscal_week,
       fsum(weekly_sale_amount) FILTER (isfinite(weekly_sale_amount)) AS weekly_sale_amount
FROM location_weekly_sales JOIN system_series USING (fiscal_year, fiscal_week)
WHERE location_id IS NOT NULL
GROUP BY 1, 2, 3, 4
