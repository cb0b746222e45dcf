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
per_user AS (
    SELECT user_id, event_date, coalesce(sum(duration), 0) AS ms, 60000 AS per_minute
    FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id, event_date
),
minutes AS (SELECT user_id, event_date, Q2(ms, per_minute) AS cmin FROM per_user),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, sum(m.cmin) AS cmin, count(*) AS users,
           coalesce(sum(m.cmin) FILTER (WHERE f.first_day = t.event_date), 0) AS new_cmin,
           count(*) FILTER (WHERE f.first_day = t.event_date) AS new_users
    FROM att t JOIN minutes m ON m.user_id = t.user_id AND m.event_date = t.event_date
    LEFT JOIN firsts f ON f.user_id = t.user_id
    GROUP BY ALL
),
fin AS (SELECT *, users * 100 AS users_c, new_users * 100 AS new_users_c FROM agg)
SELECT experiment_id, variation_id, event_date, R2(cmin, users_c) AS avg_time_spent_minutes,
       CAST(cmin AS DOUBLE) / 100.0 AS total_time_minutes, users AS unique_users,
       CAST(new_cmin AS DOUBLE) / 100.0 AS new_user_total_time_minutes, new_users AS new_user_count,
       R2(new_cmin, new_users_c) AS new_user_avg_time_spent_minutes
FROM fin
