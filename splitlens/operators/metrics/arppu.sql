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
ud AS (
    SELECT user_id, event_date,
           sum(CASE WHEN type = 'subscription' THEN CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) ELSE 0 END) AS sub_u,
           sum(CASE WHEN type = 'currency' THEN CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) ELSE 0 END) AS cur_u
    FROM purchases WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
    GROUP BY ALL
),
agg AS (
    SELECT t.experiment_id, t.variation_id, u.event_date, count(*) AS active_users,
           count(*) FILTER (WHERE u.sub_u + u.cur_u > 0) AS paying_users,
           sum(u.sub_u + u.cur_u) AS rev_u, sum(u.sub_u) AS sub_u, sum(u.cur_u) AS cur_u
    FROM att t JOIN ud u ON u.user_id = t.user_id
    WHERE u.event_date BETWEEN t.start_date AND t.end_date
    GROUP BY ALL
),
fin AS (SELECT *, paying_users * 1000000 AS pay_u FROM agg)
SELECT experiment_id, variation_id, event_date, R4(rev_u, pay_u) AS arppu,
       CAST(rev_u AS DOUBLE) / 1e6 AS total_revenue, CAST(sub_u AS DOUBLE) / 1e6 AS total_subscribe_revenue,
       CAST(cur_u AS DOUBLE) / 1e6 AS total_order_revenue, active_users, paying_users
FROM fin
