{windows},
att AS (
    SELECT experiment_id, user_id, event_date, variation_id FROM (
        SELECT a.experiment_id, a.user_id, a.event_date, a.variation_id,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id, a.event_date
                                  ORDER BY a.timestamp_assigned, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
          AND a.event_date BETWEEN w.start_date AND w.end_date
    ) WHERE rn = 1
),
acts AS (SELECT user_id, event_date, event_id FROM chat_sends WHERE user_id IS NOT NULL AND method = 'continue'),
agg AS (
    SELECT t.experiment_id, t.variation_id, e.event_date, count(DISTINCT e.event_id) AS n,
           count(DISTINCT e.user_id) AS users
    FROM att t JOIN acts e ON e.user_id = t.user_id AND e.event_date = t.event_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, n AS total_continue, users AS unique_continue_users,
       coalesce(R4(n, users), 0.0) AS continue_ratio
FROM agg
