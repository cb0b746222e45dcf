{windows},
att AS (
    SELECT experiment_id, user_id, event_date, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.event_date, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id, a.event_date
                                  ORDER BY a.timestamp_assigned, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
          AND a.event_date BETWEEN w.start_date AND w.end_date
    ) WHERE rn = 1
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
),
per_user AS (SELECT user_id, event_date, count(DISTINCT bot_id) AS items FROM bot_views
             WHERE user_id IS NOT NULL GROUP BY ALL),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, sum(p.items) AS click, count(*) AS users,
           sum(CASE WHEN f.first_day = t.event_date THEN p.items ELSE 0 END) AS new_click,
           count(*) FILTER (WHERE f.first_day = t.event_date) AS new_users
    FROM att t JOIN per_user p ON p.user_id = t.user_id AND p.event_date = t.event_date
    LEFT JOIN firsts f ON f.user_id = t.user_id
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R4(click, users) AS avg_bot_clicked,
       click AS total_click, users AS total_user, new_click AS new_user_total_click,
       new_users AS new_user_total_user, R4(new_click, new_users) AS new_user_avg_bot_clicked
FROM agg
