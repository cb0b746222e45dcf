{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id,
           any_value(w.start_date) AS start_date, any_value(w.end_date) AS end_date
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY a.experiment_id, a.user_id, a.event_date
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
),
clicked AS (SELECT DISTINCT user_id, event_date FROM bot_views
            WHERE user_id IS NOT NULL AND source = 'tag:Explore'),
chatted AS (SELECT DISTINCT user_id, event_date FROM chat_sends
            WHERE user_id IS NOT NULL AND source = 'tag:Explore'),
flags AS (
    SELECT t.experiment_id, t.variation_id, t.event_date,
           coalesce(f.first_day = t.event_date, false) AS is_new, ch.user_id IS NOT NULL AS chat
    FROM att t JOIN clicked c ON c.user_id = t.user_id AND c.event_date = t.event_date
    LEFT JOIN chatted ch ON ch.user_id = t.user_id AND ch.event_date = t.event_date
    LEFT JOIN firsts f ON f.user_id = t.user_id
),
agg AS (
    SELECT experiment_id, variation_id, event_date, count(*) FILTER (WHERE chat) AS chat_users,
           count(*) AS clicked_users, count(*) FILTER (WHERE is_new) AS new_clicked,
           count(*) FILTER (WHERE is_new AND chat) AS new_chat
    FROM flags GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, coalesce(R4(chat_users, clicked_users), 0.0) AS chat_start_rate,
       chat_users, clicked_users, new_clicked AS new_clicked_users, new_chat AS new_chat_users,
       coalesce(R4(new_chat, new_clicked), 0.0) AS new_chat_start_rate
FROM agg
