-- uses: system_series, location_panel
SELECT location_id, avg(weekly_sale_amount) AS recent_mean,
       recent_mean / nullif(sum(recent_mean) OVER (), 0) AS share
FROM location_panel
WHERE week_index > (SELECT max(week_index) - 13 FROM system_series)
GROUP BY location_id
