{windows},
att AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.event_date, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.event_date <= w.end_date
    ) WHERE rn = 1
),
sess AS (SELECT DISTINCT user_id, event_date FROM sessions WHERE user_id IS NOT NULL),
rev AS (
    SELECT user_id, event_date, sum(u) AS rev_u FROM (
        SELECT user_id, event_date, CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) AS u FROM purchases
        WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
        UNION ALL
        SELECT user_id, event_date, CAST(coalesce(ad_revenue, 0) * 1000000 AS BIGINT) FROM ad_impressions
        WHERE user_id IS NOT NULL
    ) GROUP BY ALL
),
ud AS (
    SELECT t.experiment_id, t.variation_id, t.user_id, s.event_date, coalesce(r.rev_u, 0) AS rev_u
    FROM att t JOIN sess s ON s.user_id = t.user_id
    LEFT JOIN rev r ON r.user_id = t.user_id AND r.event_date = s.event_date
    WHERE s.event_date BETWEEN t.start_date AND t.end_date
),
days AS (SELECT DISTINCT experiment_id, variation_id, event_date FROM ud),
agg AS (
    SELECT d.experiment_id, d.variation_id, d.event_date,
           (SELECT sum(u.rev_u) FROM ud u WHERE u.experiment_id = d.experiment_id
              AND u.variation_id = d.variation_id AND u.event_date <= d.event_date) AS rev_u,
           (SELECT count(DISTINCT u.user_id) FROM ud u WHERE u.experiment_id = d.experiment_id
              AND u.variation_id = d.variation_id AND u.event_date <= d.event_date) AS users
    FROM days d
),
fin AS (SELECT *, users * 1000000 AS users_u FROM agg)
SELECT experiment_id, variation_id, event_date, R4(rev_u, users_u) AS cumulative_ltv,
       CAST(rev_u AS DOUBLE) / 1e6 AS cumulative_revenue, users AS cumulative_users
FROM fin
