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
alive AS (SELECT DISTINCT user_id, active_date FROM active_users
          WHERE user_id IS NOT NULL AND user_id <> '' AND keep_alive_flag = 1),
base AS (
    SELECT f.experiment_id, f.variation_id, f.user_id, a.active_date AS event_date
    FROM fatt f JOIN alive a ON a.user_id = f.user_id
    WHERE a.active_date BETWEEN f.start_date AND f.end_date
),
agg AS (
    SELECT b.experiment_id, b.variation_id, b.event_date, count(*) AS base,
           count(r.user_id) AS kept
    FROM base b LEFT JOIN alive r ON r.user_id = b.user_id AND r.active_date = b.event_date + {n}
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R4(kept, base) AS d{n}_retention_rate,
       kept AS d{n}_retained_users, base AS active_users
FROM agg
