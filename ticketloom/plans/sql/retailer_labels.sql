-- A retailer is anomalous if any of its claims is.
SELECT location_id, coalesce(bool_or(is_anomalous), false) AS is_anomalous
FROM retailer_claims
WHERE location_id IS NOT NULL
GROUP BY location_id
