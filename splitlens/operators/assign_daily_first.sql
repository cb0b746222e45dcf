{windows}
SELECT experiment_id, user_id, variation_id, event_date FROM (
    SELECT a.experiment_id, a.user_id, a.event_date, a.variation_id,
           row_number() OVER (PARTITION BY a.experiment_id, a.user_id, a.event_date
                              ORDER BY a.timestamp_assigned, a.variation_id) AS rn
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
) WHERE rn = 1
