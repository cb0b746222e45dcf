{windows}
SELECT experiment_id, user_id, variation_id FROM (
    SELECT a.experiment_id, a.user_id, a.variation_id,
           row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                              ORDER BY a.event_date, a.variation_id) AS rn
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
) WHERE rn = 1
