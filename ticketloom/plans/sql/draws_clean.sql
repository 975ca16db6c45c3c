-- Sheet rows of listed files that have a readable date and sales.
WITH trimmed AS (
    SELECT game_name, sheet_row, trim(jackpot_date, ' ') AS day,
           trim(draw_sales, ' ') AS sales, trim(jackpot, ' ') AS prize,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM draw_sheet_rows JOIN game_settings USING (source_file)
), typed AS (
    SELECT game_name, sheet_row,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                THEN try_strptime(day[:10], '%Y-%m-%d')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(day, '%m/%d/%Y') END::DATE AS draw_date,
           try_cast(if(regexp_full_match(sales, number), sales, NULL) AS DOUBLE) AS draw_sales,
           try_cast(if(regexp_full_match(prize, number), prize, NULL) AS DOUBLE) AS jackpot
    FROM trimmed
)
SELECT game_name, sheet_row, draw_date, draw_sales,
       if(isfinite(jackpot), jackpot, NULL) AS jackpot_amount
FROM typed
WHERE year(draw_date) > 0 AND isfinite(draw_sales)
