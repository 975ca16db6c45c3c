-- Each request once, with defaults and the limits that it violates.
WITH filled AS (
    SELECT DISTINCT request_id, coalesce(horizon_weeks, 1) AS horizon_weeks,
           coalesce(top_n, 20) AS top_n
    FROM allocation_requests
)
SELECT *, concat_ws(',', if(horizon_weeks BETWEEN 1 AND 8, NULL, 'horizon_weeks'),
                    if(top_n BETWEEN 1 AND 3000, NULL, 'top_n')) AS violations,
       violations = '' AS is_valid
FROM filled
