-- uses: system_series
WITH earlier AS (
    SELECT *, 2 * pi() * fiscal_week / 52 AS angle,
           list(system_sales)
               OVER (ORDER BY week_index ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS past
    FROM system_series
)
SELECT week_index, fiscal_year, fiscal_week, system_sales,
       if(abs(sin(angle)) <= 1e-12, 0, sin(angle)) AS week_sin,
       if(abs(cos(angle)) <= 1e-12, 0, cos(angle)) AS week_cos,
       least(floor((fiscal_week - 1) / 13) + 1, 4) AS fiscal_quarter,
       past[-1] AS sales_lag_1, past[-2] AS sales_lag_2, past[-4] AS sales_lag_4,
       past[-8] AS sales_lag_8, past[-13] AS sales_lag_13,
       if(len(past) >= 4, list_avg(past[-4:]), NULL) AS sales_roll_4,
       if(len(past) >= 8, list_avg(past[-8:]), NULL) AS sales_roll_8,
       if(len(past) >= 13, list_avg(past), NULL) AS sales_roll_13,
       sales_roll_4 - sales_roll_13 AS sales_trend
FROM earlier
