{windows}
SELECT experiment_id,
       replace(replace(array_to_string(tags, '_'), ',', '_'), ' ', '') AS tags,
       CAST(len(variations) AS INTEGER) AS arm_count,
       variations[1].key AS control_key,
       status, start_ts, end_ts
FROM catalog_ts
WHERE created_ts IS NULL OR year(created_ts) >= 2025
