{windows}
SELECT a.experiment_id, a.user_id, a.variation_id, min(a.timestamp_assigned) AS first_ts,
       CAST(min(a.timestamp_assigned) AS DATE) AS first_date
FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
  AND a.timestamp_assigned >= CAST(w.start_date AS TIMESTAMP)
  AND a.timestamp_assigned <= CAST(w.end_date AS TIMESTAMP) + INTERVAL 86399 SECOND
GROUP BY a.experiment_id, a.user_id, a.variation_id
