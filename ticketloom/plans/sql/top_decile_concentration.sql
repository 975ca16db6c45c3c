-- Interpolating between two equal amounts can overshoot them by a rounding error.
WITH claims AS (
    SELECT location_id, if(isfinite(claim_amount), claim_amount, NULL) AS amount,
           quantile_cont(amount, 0.9) OVER (PARTITION BY location_id) AS p90
    FROM retailer_claims
    WHERE location_id IS NOT NULL
)
SELECT location_id, count(*) AS n_claims, max(p90) AS p90_claim_amount,
       if(count(*) >= 2 AND fsum(amount) > 0,
          fsum(amount) FILTER (amount >= p90 - 1e-14 * abs(p90)) / fsum(amount), 0)
           AS top10_amount_ratio
FROM claims
GROUP BY location_id
