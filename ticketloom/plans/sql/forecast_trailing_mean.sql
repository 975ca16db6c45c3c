-- uses: draws_clean, expanding_folds
WITH folds AS (
    SELECT f.*, draw_sales FROM expanding_folds f JOIN draws_clean USING (game_name, sheet_row)
), means AS (
    SELECT game_name, fold, list_avg(list(draw_sales ORDER BY draw_number DESC)[:7]) AS mean
    FROM folds
    WHERE split = 'train'
    GROUP BY game_name, fold
)
SELECT game_name, fold, sheet_row, draw_date, draw_sales, mean AS predicted_sales
FROM folds JOIN means USING (game_name, fold)
WHERE split = 'test'
