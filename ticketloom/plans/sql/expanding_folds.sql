-- uses: draws_clean
WITH numbered AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
    FROM (SELECT *, count(*) OVER (PARTITION BY game_name) // 6 AS stretch,
                 row_number() OVER (PARTITION BY game_name ORDER BY draw_date, sheet_row) AS n
          FROM draws_clean)
)
SELECT game_name, fold, sheet_row, draw_date, n::INT AS draw_number,
       if(n <= fold * stretch, 'train', 'test') AS split
FROM numbered
WHERE stretch > 0 AND n <= fold * stretch + 30
