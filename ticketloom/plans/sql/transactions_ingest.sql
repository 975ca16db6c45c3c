-- Each transaction once.
SELECT transaction_id, player_id, calendar_date, game_name, game_sub_type,
       if(isfinite(ticket_price), ticket_price, NULL) AS ticket_price, quantity,
       if(isfinite(transaction_amount), transaction_amount, NULL) AS transaction_amount,
       count(*) OVER copies AS times_seen
FROM player_transactions
WINDOW copies AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER copies = 1
