-- uses: lof_scores, density_outlier_scores, retailer_labels
WITH scores AS (
    SELECT 'local_outlier_factor' AS model, location_id, anomaly_score, is_flagged FROM lof_scores
    UNION ALL
    SELECT 'dbscan_outlier', location_id, anomaly_score, is_flagged FROM density_outlier_scores
), ranked AS (
    SELECT *, row_number() OVER (own ORDER BY round(anomaly_score, 9) DESC, location_id)
              <= sum(is_anomalous::INT) OVER own AS in_top_k
    FROM scores JOIN retailer_labels USING (location_id)
    WINDOW own AS (PARTITION BY model)
), counts AS (
    SELECT model, count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_anomalous) AS k,
           count(*) FILTER (is_flagged AND is_anomalous) AS hits,
           count(*) FILTER (in_top_k AND is_anomalous) AS top_hits
    FROM ranked
    GROUP BY model
)
SELECT model, round_even(hits / greatest(flagged, 1), 4) AS "precision",
       round_even(hits / greatest(k, 1), 4) AS recall,
       round_even(2 * hits / greatest(flagged + k, 1), 4) AS f1,
       round_even(top_hits / nullif(k, 0), 4) AS precision_at_k,
       flagged AS n_flagged, k AS n_true_anomalies
FROM counts
