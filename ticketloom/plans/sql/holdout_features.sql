-- uses: series_features
SELECT * EXCLUDE (purpose, part) FROM series_features WHERE purpose = 'holdout'
