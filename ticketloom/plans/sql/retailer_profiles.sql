-- uses: top_decile_concentration
WITH claims AS (
    SELECT *, if(isfinite(claim_amount), claim_amount, NULL) AS amount,
           max(calendar_date) OVER () - min(calendar_date) OVER () AS span
    FROM retailer_claims
)
SELECT location_id, count(*)::DOUBLE AS total_claims,
       coalesce(fsum(amount), 0) AS total_claim_amount, favg(amount) AS avg_claim_amount,
       median(amount) AS median_claim_amount, max(amount) AS max_claim_amount,
       coalesce(stddev_samp(amount), 0) AS claim_amount_std,
       count(*) FILTER (amount > 1000) / count(*) AS large_claim_ratio,
       avg(claim_hour) AS avg_claim_hour, coalesce(stddev_samp(claim_hour), 0) AS claim_hour_std,
       count(*) FILTER (claim_hour IN (22, 23) OR claim_hour BETWEEN 0 AND 5) / count(*)
           AS off_hours_ratio,
       avg(days_since_draw) AS avg_days_since_draw,
       min(days_since_draw)::DOUBLE AS min_days_since_draw,
       count(*) FILTER (days_since_draw = 0) / count(*) AS same_day_claim_ratio,
       count(*) / greatest(max(span) / 30, 1) AS claims_per_month,
       max(top10_amount_ratio) AS top10_amount_ratio
FROM claims JOIN top_decile_concentration USING (location_id)
GROUP BY location_id
