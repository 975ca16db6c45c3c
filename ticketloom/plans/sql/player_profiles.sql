-- The 14 features of every player.
WITH purchases AS (
    SELECT *, if(isfinite(transaction_amount), transaction_amount, NULL) AS amount,
           if(isfinite(ticket_price), ticket_price, NULL) AS price,
           max(calendar_date) OVER () AS today
    FROM player_transactions
)
SELECT player_id, (max(today) - max(calendar_date))::DOUBLE AS days_since_last_txn,
       count(*)::DOUBLE AS total_transactions, count(DISTINCT calendar_date)::DOUBLE AS active_days,
       if(active_days > 0, count(*) / greatest(max(calendar_date) - min(calendar_date), 1), NULL)
           AS txn_per_active_day,
       coalesce(fsum(amount), 0) AS total_spend, favg(amount) AS avg_spend_per_txn,
       max(amount) AS max_single_txn, coalesce(stddev_samp(amount), 0) AS spend_std,
       count(*) FILTER (game_sub_type = 'Scratcher') / count(*) AS scratcher_ratio,
       count(*) FILTER (game_sub_type IN ('Multi-State', 'In-State', 'Quick Draw')) / count(*)
           AS draw_game_ratio,
       count(DISTINCT game_name)::DOUBLE AS unique_games,
       count(DISTINCT game_sub_type)::DOUBLE AS unique_game_types,
       favg(price) AS avg_ticket_price, max(price) AS max_ticket_price
FROM purchases
WHERE player_id IS NOT NULL
GROUP BY player_id
