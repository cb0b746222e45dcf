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
chats AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, t.user_id,
           coalesce(f.first_day = t.event_date, false) AS is_new, c.event_id, c.prompt_id
    FROM att t JOIN chat_sends c ON c.user_id = t.user_id AND c.event_date = t.event_date
    LEFT JOIN firsts f ON f.user_id = t.user_id
    WHERE c.source = 'tag:Explore'
),
agg AS (
    SELECT experiment_id, variation_id, event_date, count(event_id) AS total_chat_rounds,
           count(DISTINCT user_id) AS unique_users, count(DISTINCT prompt_id) AS chat_bots,
           count(DISTINCT event_id) AS e, count(DISTINCT user_id) AS u, count(DISTINCT prompt_id) AS p,
           count(DISTINCT event_id) FILTER (WHERE is_new) AS e_new,
           count(DISTINCT user_id) FILTER (WHERE is_new) AS u_new
    FROM chats GROUP BY ALL
),
fin AS (SELECT *, u * p AS up, u_new * p AS unp FROM agg)
SELECT experiment_id, variation_id, event_date, total_chat_rounds, unique_users, chat_bots,
       R2(e, u) AS chat_depth_user, R2(e, p) AS chat_depth_bot, R4(e, up) AS chat_depth_per_user_per_bot,
       R2(e_new, u_new) AS chat_depth_user_new, R2(e_new, p) AS chat_depth_bot_new,
       R4(e_new, unp) AS chat_depth_per_user_per_bot_new
FROM fin
