{windows},
att AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.event_date, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
          AND a.event_date BETWEEN w.start_date AND w.end_date
    ) WHERE rn = 1
),
ss AS (
    SELECT t.experiment_id, t.variation_id, t.user_id, s.event_date, coalesce(s.duration, 0) AS ms
    FROM att t JOIN sessions s ON s.user_id = t.user_id
    WHERE s.event_date BETWEEN t.start_date AND t.end_date
),
days AS (SELECT DISTINCT experiment_id, variation_id, event_date FROM ss),
agg AS (
    SELECT d.experiment_id, d.variation_id, d.event_date,
           (SELECT sum(u.ms) FROM ss u WHERE u.experiment_id = d.experiment_id
              AND u.variation_id = d.variation_id AND u.event_date <= d.event_date) AS ms,
           (SELECT count(DISTINCT u.user_id) FROM ss u WHERE u.experiment_id = d.experiment_id
              AND u.variation_id = d.variation_id AND u.event_date <= d.event_date) AS users
    FROM days d
),
fin AS (SELECT *, users * 60000 AS users_ms FROM agg)
SELECT experiment_id, variation_id, event_date, R2(ms, users_ms) AS cumulative_lt,
       CAST(ms AS DOUBLE) / 60000.0 AS cumulative_time_minutes, users AS cumulative_users
FROM fin
