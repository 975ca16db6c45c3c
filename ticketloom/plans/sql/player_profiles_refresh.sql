-- uses: player_profiles
WITH loads AS (
    SELECT player_id, loaded_at <= max(loaded_at) OVER () - INTERVAL 90 DAY AS is_old
    FROM player_transactions
), actions AS (
    SELECT player_id, CASE WHEN bool_and(is_old) THEN 'kept'
                           WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS action
    FROM loads
    GROUP BY player_id
)
SELECT * FROM actions JOIN player_profiles USING (player_id)
