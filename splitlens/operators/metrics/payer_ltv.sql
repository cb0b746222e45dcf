{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY ALL
),
buyers AS (
    SELECT user_id, event_date, bool_or(coalesce(type IN ('subscription', 'currency'), false)) AS payer
    FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT user_id, event_date, sum(CAST(coalesce(revenue, 0) * 1000000 AS BIGINT)) AS rev_u FROM (
        SELECT DISTINCT user_id, event_date, revenue FROM purchases
        WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
    ) GROUP BY ALL
),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, count(*) AS users,
           count(*) FILTER (WHERE b.payer) AS payers, coalesce(sum(p.rev_u), 0) AS rev_u
    FROM att t JOIN buyers b ON b.user_id = t.user_id AND b.event_date = t.event_date
    LEFT JOIN pairs p ON p.user_id = t.user_id AND p.event_date = t.event_date
    GROUP BY ALL
),
fin AS (SELECT *, payers * 1000000 AS payers_u FROM agg)
SELECT experiment_id, variation_id, event_date, users AS total_users, users AS all_users,
       payers AS paying_users, CAST(rev_u AS DOUBLE) / 1e6 AS revenue,
       R4(rev_u, payers_u) AS LTV_experiment, R4(rev_u, payers_u) AS LTV7,
       R4(payers, users) AS purchase_rate
FROM fin
