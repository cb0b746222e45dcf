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
    SELECT c.experiment_id, c.variation_id, u.active_date AS event_date, any_value(c.start_date) AS start_date,
           count(DISTINCT c.user_id) AS kept
    FROM cohort c JOIN active_users u ON u.user_id = c.user_id
    WHERE u.active_date BETWEEN c.start_date AND c.end_date
    GROUP BY c.experiment_id, c.variation_id, u.active_date
)
SELECT d.experiment_id, d.variation_id, d.event_date, d.start_date AS register_date,
       CAST(d.event_date - d.start_date AS INTEGER) AS cohort_day, R4(d.kept, s.members) AS retention_rate,
       d.kept AS retained_users, s.members AS new_users
FROM daily d JOIN sizes s ON s.experiment_id = d.experiment_id AND s.variation_id = d.variation_id
