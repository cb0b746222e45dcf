{windows},
expo AS (
    SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
           CAST(min(a.timestamp_assigned) AS DATE) AS first_date
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
      AND a.timestamp_assigned >= CAST(w.start_date AS TIMESTAMP)
      AND a.timestamp_assigned <= CAST(w.end_date AS TIMESTAMP) + INTERVAL 86399 SECOND
    GROUP BY ALL
),
orders AS (
    SELECT user_id, event_date, CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) AS rev_u
    FROM purchases WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
),
agg AS (
    SELECT e.experiment_id, e.variation_id, o.event_date, sum(o.rev_u) AS rev_u,
           count(*) AS cnt, count(*) * 1000000 AS cnt_u
    FROM expo e JOIN orders o ON o.user_id = e.user_id
    WHERE o.event_date BETWEEN e.start_date AND e.end_date AND o.event_date >= e.first_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R2(rev_u, cnt_u) AS aov,
       CAST(rev_u AS DOUBLE) / 1e6 AS total_revenue, cnt AS total_order_cnt
FROM agg
