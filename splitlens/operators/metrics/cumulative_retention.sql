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
days AS (SELECT DISTINCT user_id, active_date AS d FROM active_users WHERE user_id IS NOT NULL AND user_id <> ''),
ranked AS (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY d) AS k FROM days),
fs AS (SELECT user_id, min(d) FILTER (WHERE k = 1) AS f1, min(d) FILTER (WHERE k = 2) AS f2
       FROM ranked WHERE k <= 2 GROUP BY user_id),
members AS (
    SELECT a.experiment_id, a.variation_id, a.start_date, a.end_date,
           greatest(f.f1, a.start_date) AS f1, CASE WHEN f.f2 IS NOT NULL THEN greatest(f.f2, a.start_date) END AS f2
    FROM fatt a JOIN fs f ON f.user_id = a.user_id
),
arms AS (SELECT DISTINCT experiment_id, variation_id, start_date, end_date FROM members),
spine AS (
    SELECT arms.experiment_id, arms.variation_id, CAST(g.generate_series AS DATE) AS event_date
    FROM arms, generate_series(CAST(arms.start_date AS TIMESTAMP), CAST(arms.end_date AS TIMESTAMP), INTERVAL 1 DAY) g
),
agg AS (
    SELECT s.experiment_id, s.variation_id, s.event_date,
           (SELECT count(*) FROM members m WHERE m.experiment_id = s.experiment_id
              AND m.variation_id = s.variation_id AND m.f1 <= s.event_date) AS reg,
           (SELECT count(*) FROM members m WHERE m.experiment_id = s.experiment_id
              AND m.variation_id = s.variation_id AND m.f2 <= s.event_date) AS ret
    FROM spine s
)
SELECT experiment_id, variation_id, event_date, R4(ret, reg) AS cumulative_retention_rate,
       ret AS cumulative_retained_users, reg AS cumulative_registered_users
FROM agg
