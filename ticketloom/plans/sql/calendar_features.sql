-- uses: draws_clean
SELECT game_name, sheet_row, draw_date, (isodow(draw_date) - 1)::INT AS day_of_week,
       month(draw_date)::INT AS month, quarter(draw_date)::INT AS quarter,
       year(draw_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
       weekofyear(draw_date)::INT AS week_of_year, (day_of_week >= 5)::INT AS is_weekend,
       (day_of_week = 1)::INT AS dow_1, (day_of_week = 2)::INT AS dow_2,
       (day_of_week = 3)::INT AS dow_3, (day_of_week = 4)::INT AS dow_4,
       (day_of_week = 5)::INT AS dow_5, (day_of_week = 6)::INT AS dow_6
FROM draws_clean
