-- uses: series_features
SELECT game_name, part::INT AS fold, * EXCLUDE (purpose, part, game_name)
FROM series_features
WHERE purpose = 'fold'
