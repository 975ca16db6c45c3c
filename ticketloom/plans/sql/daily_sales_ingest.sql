-- Six months on, a date's calendar year and quarter are its fiscal ones.
WITH stamped AS (
    SELECT *, year(calendar_date + INTERVAL 6 MONTH)::INT AS y,
           quarter(calendar_date + INTERVAL 6 MONTH)::INT AS q,
           month(calendar_date)::INT AS m, weekofyear(calendar_date)::INT AS w
    FROM daily_sales
    WHERE calendar_date IS NOT NULL
)
SELECT calendar_date, y AS fiscal_year, q AS fiscal_quarter, m AS fiscal_month, w AS fiscal_week,
       game_name, game_sub_type,
       if(isfinite(ticket_price), ticket_price, NULL) AS ticket_price,
       if(isfinite(jackpot_amount), jackpot_amount, NULL) AS jackpot_amount,
       if(isfinite(total_sale_amount), total_sale_amount, NULL) AS total_sale_amount,
       coalesce(s.fiscal_year = y AND s.fiscal_quarter = q
                AND s.fiscal_month = m AND s.fiscal_week = w, false) AS stamps_ok
FROM stamped s
