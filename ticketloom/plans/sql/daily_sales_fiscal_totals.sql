-- uses: daily_sales_ingest
WITH totals AS (
    SELECT fiscal_year, fiscal_quarter, coalesce(game_sub_type, 'unknown') AS game_sub_type,
           count(DISTINCT game_name) AS n_games, count(DISTINCT calendar_date) AS n_days,
           coalesce(fsum(total_sale_amount), 0) AS revenue
    FROM daily_sales_ingest
    GROUP BY 1, 2, 3
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY fiscal_year, fiscal_quarter), 0)
          AS revenue_share
FROM totals
