{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY ALL
),
active AS (
    SELECT t.* FROM att t
    WHERE EXISTS (SELECT 1 FROM sessions s WHERE s.user_id = t.user_id AND s.event_date = t.event_date)
),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, count(*) AS active_users,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM purchases p WHERE p.user_id = t.user_id AND p.event_date = t.event_date
                 AND p.type IN ('subscription', 'currency'))) AS paying_users
    FROM active t GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R4(paying_users, active_users) AS payment_rate_all,
       paying_users, active_users
FROM agg
