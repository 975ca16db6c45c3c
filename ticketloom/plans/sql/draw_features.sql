-- uses: series_features
SELECT * EXCLUDE (purpose, part, split, is_complete) FROM series_features WHERE purpose = 'history'
