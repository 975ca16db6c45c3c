-- Total sales per week.
SELECT (row_number() OVER (ORDER BY fiscal_year, fiscal_week) - 1)::INT AS week_index,
       fiscal_year, fiscal_week,
       coalesce(fsum(weekly_sale_amount) FILTER (isfinite(weekly_sale_amount)), 0) AS system_sales
FROM location_weekly_sales
WHERE fiscal_year IS NOT NULL AND fiscal_week IS NOT NULL
GROUP BY fiscal_year, fiscal_week
