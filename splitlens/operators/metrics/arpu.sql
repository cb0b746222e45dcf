{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY ALL
),
sess AS (SELECT DISTINCT user_id, event_date FROM sessions WHERE user_id IS NOT NULL),
rev AS (
    SELECT user_id, event_date, sum(CAST(coalesce(revenue, 0) * 1000000 AS BIGINT)) AS rev_u
    FROM purchases WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
    GROUP BY ALL
),
armday AS (
    SELECT t.experiment_id, t.variation_id, t.event_date,
           count(s.user_id) AS active_users, coalesce(sum(r.rev_u), 0) AS purch_u
    FROM att t
    LEFT JOIN sess s ON s.user_id = t.user_id AND s.event_date = t.event_date
    LEFT JOIN rev r ON r.user_id = t.user_id AND r.event_date = t.event_date
    GROUP BY ALL
),
ads AS (
    SELECT event_date, sum(CAST(coalesce(ad_revenue, 0) * 1000000 AS BIGINT)) AS ad_u
    FROM ad_impressions GROUP BY ALL
),
exp_act AS (SELECT experiment_id, event_date, sum(active_users) AS tot FROM armday GROUP BY ALL),
fin AS (
    SELECT d.experiment_id, d.variation_id, d.event_date, d.active_users, d.purch_u, e.tot,
           coalesce(a.ad_u, 0) AS ad_u
    FROM armday d JOIN exp_act e ON e.experiment_id = d.experiment_id AND e.event_date = d.event_date
    LEFT JOIN ads a ON a.event_date = d.event_date
    WHERE d.active_users > 0
),
nd AS (
    SELECT *, CAST(purch_u AS HUGEINT) * tot + CAST(ad_u AS HUGEINT) * active_users AS x,
           CAST(1000000 AS HUGEINT) * tot * active_users AS y
    FROM fin
)
SELECT experiment_id, variation_id, event_date, R4(x, y) AS arpu,
       CAST(purch_u AS DOUBLE) / 1e6 + CAST(ad_u AS DOUBLE) / 1e6 * active_users / tot AS total_revenue,
       active_users
FROM nd
