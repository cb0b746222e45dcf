{windows},
fatt AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.timestamp_assigned, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.user_id <> '' AND a.variation_id IS NOT NULL
          AND a.timestamp_assigned IS NOT NULL
    ) WHERE rn = 1
),
cohort AS (
    SELECT f.* FROM fatt f
    WHERE EXISTS (SELECT 1 FROM active_users u WHERE u.user_id = f.user_id AND u.active_date = f.start_date)
),
sizes AS (SELECT experiment_id, variation_id, count(*) AS members FROM cohort GROUP BY ALL),
daily AS (
    SELECT c.experiment_id, c.variation_id, s.event_date, any_value(c.start_date) AS start_date,
           sum(coalesce(s.duration, 0)) AS ms, count(DISTINCT c.user_id) AS users
    FROM cohort c JOIN sessions s ON s.user_id = c.user_id
    WHERE s.event_date BETWEEN c.start_date AND c.end_date
    GROUP BY c.experiment_id, c.variation_id, s.event_date
)
SELECT experiment_id, variation_id, event_date, start_date AS register_date,
       CAST(event_date - start_date AS INTEGER) AS cohort_day,
       CAST(ms AS DOUBLE) / 60000.0 / users AS avg_time_spent_minutes,
       CAST(ms AS DOUBLE) / 60000.0 AS total_time_spent, users AS active_users
FROM daily
