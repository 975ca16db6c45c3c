-- Each claim once.
SELECT claim_id, location_id, calendar_date, claim_hour,
       if(isfinite(claim_amount), claim_amount, NULL) AS claim_amount,
       days_since_draw, is_anomalous, count(*) OVER copies AS times_seen
FROM retailer_claims
WINDOW copies AS (PARTITION BY claim_id)
QUALIFY row_number() OVER copies = 1
