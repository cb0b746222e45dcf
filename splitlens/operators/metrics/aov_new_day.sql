{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY ALL
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
),
cohort AS (SELECT t.* FROM att t JOIN firsts f ON f.user_id = t.user_id AND f.first_day = t.event_date),
orders AS (
    SELECT user_id, event_date AS order_date, CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) AS rev_u
    FROM purchases WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
),
agg AS (
    SELECT c.experiment_id, c.variation_id, c.event_date,
           coalesce(sum(o.rev_u) FILTER (WHERE o.order_date <= c.event_date + 1), 0) AS rev1_u,
           count(*) FILTER (WHERE o.order_date <= c.event_date + 1) AS cnt1,
           sum(o.rev_u) AS rev3_u, count(*) AS cnt3
    FROM cohort c JOIN orders o ON o.user_id = c.user_id
    WHERE o.order_date BETWEEN c.event_date AND c.event_date + 3
    GROUP BY ALL
),
fin AS (SELECT *, cnt1 * 1000000 AS cnt1_u, cnt3 * 1000000 AS cnt3_u FROM agg)
SELECT experiment_id, variation_id, event_date,
       R2(rev1_u, cnt1_u) AS aov_day1, CAST(rev1_u AS DOUBLE) / 1e6 AS revenue_day1,
       cnt1 AS order_cnt_day1,
       R2(rev3_u, cnt3_u) AS aov_day3, CAST(rev3_u AS DOUBLE) / 1e6 AS revenue_day3,
       cnt3 AS order_cnt_day3
FROM fin
