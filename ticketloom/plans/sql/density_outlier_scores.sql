-- uses: retailer_distances
WITH core AS (
    SELECT location_id FROM retailer_distances WHERE distance <= 0.5
    GROUP BY location_id HAVING count(*) >= 50
), marked AS (
    SELECT location_id, NOT bool_or(distance <= 0.5 AND neighbour_id IN (FROM core)) AS is_noise
    FROM retailer_distances
    GROUP BY location_id
), remoteness AS (
    SELECT location_id, list_avg(min(distance, 5)) AS d
    FROM retailer_distances
    WHERE neighbour_id IN (SELECT location_id FROM marked WHERE NOT is_noise)
      AND EXISTS (FROM marked WHERE is_noise)
    GROUP BY location_id
)
SELECT location_id, is_noise, d AS mean_distance,
       coalesce(0.7 * is_noise::DOUBLE
                + 0.3 * (d - min(d) OVER ()) / (max(d) OVER () - min(d) OVER () + 1e-9),
                is_noise::DOUBLE) AS anomaly_score,
       anomaly_score >= 0.6 AS is_flagged
FROM marked LEFT JOIN remoteness USING (location_id)
