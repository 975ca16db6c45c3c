-- uses: draws_clean
SELECT * FROM draws_clean WHERE game_name = 'Grand Marmot'
