-- uses: draws_clean
WITH earlier AS (
    SELECT *, list(draw_sales) OVER (PARTITION BY game_name ORDER BY draw_date, sheet_row
                                     ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS past
    FROM draws_clean
)
SELECT game_name, sheet_row, draw_date,
       past[-1] AS sales_lag_1, past[-2] AS sales_lag_2, past[-3] AS sales_lag_3,
       past[-7] AS sales_lag_7, past[-14] AS sales_lag_14,
       if(len(past) >= 3, list_avg(past[-3:]), NULL) AS sales_roll_3,
       if(len(past) >= 7, list_avg(past[-7:]), NULL) AS sales_roll_7,
       if(len(past) >= 14, list_avg(past), NULL) AS sales_roll_14,
       sales_roll_7 - sales_roll_14 AS sales_trend
FROM earlier
