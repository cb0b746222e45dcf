{windows}
SELECT experiment_id, CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date,
       replace(replace(array_to_string(tags, '_'), ',', '_'), ' ', '') AS tags,
       CAST(len(variations) AS INTEGER) AS arm_count,
       variations[1].key AS control_key
FROM catalog_ts
WHERE status = 'running' AND start_ts >= as_of - INTERVAL 90 DAY
