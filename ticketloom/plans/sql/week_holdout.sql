-- uses: system_series, location_panel
WITH weeks AS (
    SELECT *, if(week_index > max(week_index) OVER () - 52, 'test', 'train') AS split
    FROM system_series
), located AS (
    SELECT split, count(location_id) AS n_rows, count(DISTINCT location_id) AS n_locations
    FROM weeks LEFT JOIN location_panel USING (week_index)
    GROUP BY split
)
SELECT split, count(*)::INT AS n_weeks, min(week_index) AS first_week_index,
       max(week_index) AS last_week_index, n_rows AS n_location_weeks, n_locations,
       fsum(system_sales) AS total_sales
FROM weeks JOIN located USING (split)
GROUP BY ALL
