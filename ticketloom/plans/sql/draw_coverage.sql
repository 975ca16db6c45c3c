-- uses: draws_clean
SELECT game_name, count(*) AS n_draws, min(draw_date) AS first_date, max(draw_date) AS last_date
FROM draws_clean
GROUP BY game_name
