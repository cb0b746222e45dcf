{windows},
chosen AS (
    SELECT experiment_id, as_of,
           CASE WHEN n_phases > 1 THEN 1 ELSE 0 END AS idx,
           CASE WHEN n_phases > 1 THEN phases[2] ELSE phases[1] END AS ph
    FROM catalog_ts WHERE n_phases > 0
)
SELECT experiment_id,
       CASE WHEN ph.name IS NULL OR ph.name = '' THEN 'Phase ' || CAST(idx + 1 AS VARCHAR)
            ELSE ph.name END AS phase_name,
       CAST(CASE WHEN regexp_full_match(ph.dateStarted,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
           THEN try_cast(replace(replace(ph.dateStarted, 'T', ' '), 'Z', '') AS TIMESTAMP) END
           AS DATE) AS start_date,
       coalesce(CAST(CASE WHEN regexp_full_match(ph.dateEnded,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
           THEN try_cast(replace(replace(ph.dateEnded, 'T', ' '), 'Z', '') AS TIMESTAMP) END
           AS DATE), CAST(as_of AS DATE)) AS end_date
FROM chosen
