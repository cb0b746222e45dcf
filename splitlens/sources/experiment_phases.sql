{windows},
phases_long AS (
    SELECT c.experiment_id, c.as_of, i - 1 AS phase_idx, c.phases[i] AS ph
    FROM catalog_ts c, range(1, c.n_phases + 1) r(i)
),
parsed AS (
    SELECT experiment_id, as_of, CAST(phase_idx AS INTEGER) AS phase_idx, ph.name AS phase_name,
           CASE WHEN regexp_full_match(ph.dateStarted,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
               THEN try_cast(replace(replace(ph.dateStarted, 'T', ' '), 'Z', '') AS TIMESTAMP) END
               AS start_ts,
           CASE WHEN regexp_full_match(ph.dateEnded,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
               THEN try_cast(replace(replace(ph.dateEnded, 'T', ' '), 'Z', '') AS TIMESTAMP) END
               AS end_ts
    FROM phases_long
)
SELECT experiment_id, phase_idx, phase_name, start_ts, end_ts
FROM parsed
WHERE CAST(start_ts AS DATE) >= CAST(CAST(as_of AS DATE) - INTERVAL 3 MONTH AS DATE)
