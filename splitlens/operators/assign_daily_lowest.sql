{windows}
SELECT a.experiment_id, a.user_id, min(a.variation_id) AS variation_id, a.event_date
FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
GROUP BY a.experiment_id, a.user_id, a.event_date
