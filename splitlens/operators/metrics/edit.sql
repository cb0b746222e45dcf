{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY a.experiment_id, a.user_id, a.event_date
),
acts AS (SELECT user_id, event_date, event_id FROM chat_sends WHERE user_id IS NOT NULL AND method = 'edit'),
agg AS (
    SELECT t.experiment_id, t.variation_id, e.event_date, count(DISTINCT e.event_id) AS n,
           count(DISTINCT e.user_id) AS users
    FROM att t JOIN acts e ON e.user_id = t.user_id AND e.event_date = t.event_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, n AS total_edit, users AS unique_edit_users,
       coalesce(R4(n, users), 0.0) AS edit_ratio
FROM agg
