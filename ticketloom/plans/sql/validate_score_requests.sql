-- Each request once, with the columns that are missing or out of range.
SELECT DISTINCT request_id, location_id, violations = '' AS is_valid, violations
FROM (
    SELECT request_id, location_id, concat_ws(',',
        if(location_id IS NOT NULL, NULL, 'location_id'),
        if(isfinite(total_claims) AND total_claims >= 0,
           NULL, 'total_claims'),
        if(isfinite(total_claim_amount) AND total_claim_amount >= 0,
           NULL, 'total_claim_amount'),
        if(isfinite(avg_claim_amount) AND avg_claim_amount >= 0,
           NULL, 'avg_claim_amount'),
        if(isfinite(median_claim_amount) AND median_claim_amount >= 0,
           NULL, 'median_claim_amount'),
        if(isfinite(max_claim_amount) AND max_claim_amount >= 0,
           NULL, 'max_claim_amount'),
        if(isfinite(claim_amount_std) AND claim_amount_std >= 0,
           NULL, 'claim_amount_std'),
        if(isfinite(large_claim_ratio) AND large_claim_ratio BETWEEN 0 AND 1,
           NULL, 'large_claim_ratio'),
        if(isfinite(avg_claim_hour) AND avg_claim_hour BETWEEN 0 AND 23,
           NULL, 'avg_claim_hour'),
        if(isfinite(claim_hour_std) AND claim_hour_std >= 0,
           NULL, 'claim_hour_std'),
        if(isfinite(off_hours_ratio) AND off_hours_ratio BETWEEN 0 AND 1,
           NULL, 'off_hours_ratio'),
        if(isfinite(avg_days_since_draw) AND avg_days_since_draw >= 0,
           NULL, 'avg_days_since_draw'),
        if(isfinite(min_days_since_draw) AND min_days_since_draw >= 0,
           NULL, 'min_days_since_draw'),
        if(isfinite(same_day_claim_ratio) AND same_day_claim_ratio BETWEEN 0 AND 1,
           NULL, 'same_day_claim_ratio'),
        if(isfinite(claims_per_month) AND claims_per_month >= 0,
           NULL, 'claims_per_month'),
        if(isfinite(top10_amount_ratio) AND top10_amount_ratio BETWEEN 0 AND 1,
           NULL, 'top10_amount_ratio')
    ) AS violations
    FROM score_requests
)
