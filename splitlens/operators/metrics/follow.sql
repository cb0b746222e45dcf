{windows},
att AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.event_date DESC, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
    ) WHERE rn = 1
),
acts AS (SELECT user_id, event_date, event_id FROM app_actions WHERE user_id IS NOT NULL AND action = 'bot_follow'),
agg AS (
    SELECT t.experiment_id, t.variation_id, e.event_date, count(DISTINCT e.event_id) AS n,
           count(DISTINCT e.user_id) AS users
    FROM att t JOIN acts e ON e.user_id = t.user_id WHERE e.event_date BETWEEN t.start_date AND t.end_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, n AS total_follow, users AS unique_follow_users,
       coalesce(R4(n, users), 0.0) AS follow_ratio
FROM agg
