SELECT a.experiment_id, a.user_id, a.variation_id, a.event_date, a.timestamp_assigned, a.event_date AS row_date
FROM assignments a
WHERE a.event_date IS NOT NULL
