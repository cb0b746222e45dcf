{windows},
span AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM windows),
parts AS (
    SELECT user_id, event_date,
           CASE WHEN type = 'subscription' THEN CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) ELSE 0 END AS sub_u,
           CASE WHEN type = 'currency' THEN CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) ELSE 0 END AS cur_u,
           0 AS ad_u
    FROM purchases, span
    WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
      AND event_date BETWEEN span.lo AND span.hi
    UNION ALL
    SELECT user_id, event_date, 0, 0, CAST(coalesce(ad_revenue, 0) * 1000000 AS BIGINT)
    FROM ad_impressions, span
    WHERE user_id IS NOT NULL AND event_date BETWEEN span.lo AND span.hi
),
agg AS (
    SELECT user_id, event_date, sum(sub_u) AS sub_u, sum(cur_u) AS cur_u, sum(ad_u) AS ad_u
    FROM parts GROUP BY user_id, event_date
)
SELECT user_id, event_date, CAST(sub_u AS DOUBLE) / 1e6 AS subscribe_revenue,
       CAST(cur_u AS DOUBLE) / 1e6 AS currency_revenue, CAST(ad_u AS DOUBLE) / 1e6 AS ad_revenue,
       CAST(sub_u + cur_u + ad_u AS DOUBLE) / 1e6 AS total_revenue
FROM agg
