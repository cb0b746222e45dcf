-- Shared prefix: as_of (end of the last logged exposure day), the flattened
-- catalogue and the current-phase window of every experiment with phases.
WITH clock AS (
    SELECT CAST(max(event_date) AS TIMESTAMP) + INTERVAL 86399 SECOND AS as_of FROM assignments
),
catalog_raw AS (
    SELECT name AS experiment_id, status, dateCreated, tags, variations, phases,
           len(phases) AS n_phases,
           CASE WHEN len(phases) > 0 THEN phases[len(phases)].dateStarted END AS start_txt,
           CASE WHEN len(phases) > 0 THEN phases[len(phases)].dateEnded END AS end_txt
    FROM experiments
),
catalog_ts AS (
    SELECT c.*, clock.as_of,
           date_trunc('second', CASE WHEN regexp_full_match(start_txt,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
               THEN try_cast(replace(replace(start_txt, 'T', ' '), 'Z', '') AS TIMESTAMP) END)
               AS start_ts,
           CASE WHEN n_phases = 0 THEN NULL ELSE coalesce(
               date_trunc('second', CASE WHEN regexp_full_match(end_txt,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                   THEN try_cast(replace(replace(end_txt, 'T', ' '), 'Z', '') AS TIMESTAMP) END),
               clock.as_of) END AS end_ts,
           CASE WHEN regexp_full_match(dateCreated,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
               THEN try_cast(replace(replace(dateCreated, 'T', ' '), 'Z', '') AS TIMESTAMP) END
               AS created_ts
    FROM catalog_raw c CROSS JOIN clock
),
windows AS (
    SELECT experiment_id, CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date
    FROM catalog_ts WHERE start_ts IS NOT NULL
)
