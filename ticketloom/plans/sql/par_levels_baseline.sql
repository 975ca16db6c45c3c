-- uses: system_series, current_shares
WITH RECURSIVE ahead AS (
    SELECT 0 AS step, arg_max(fiscal_year, week_index) AS year,
           arg_max(fiscal_week, week_index) AS week,
           list(system_sales ORDER BY week_index)[-4:] AS totals
    FROM system_series
    HAVING count(*) >= 4
    UNION ALL
    SELECT step + 1, year + greatest(week, 0) // 52, if(week >= 52, week % 52, week) + 1,
           list_append(totals[2:], list_avg(totals))
    FROM ahead
    WHERE step < 8
)
SELECT location_id, step, year AS fiscal_year, week AS fiscal_week, share,
       totals[4] AS predicted_system_sales, share * totals[4] AS predicted_sales,
       1.1 * predicted_sales AS par_level
FROM (SELECT *, unnest(generate_series(1, 8))::INT AS step FROM current_shares)
JOIN ahead USING (step)
WHERE share IS NOT NULL
