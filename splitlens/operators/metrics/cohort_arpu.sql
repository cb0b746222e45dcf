{windows},
cohort AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.timestamp_assigned, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
          AND a.timestamp_assigned < CAST(w.start_date + 1 AS TIMESTAMP)
    ) WHERE rn = 1
),
sizes AS (SELECT experiment_id, variation_id, count(*) AS members FROM cohort GROUP BY ALL),
rev AS (
    SELECT user_id, event_date, sum(u) AS rev_u FROM (
        SELECT user_id, event_date, CAST(coalesce(revenue, 0) * 1000000 AS BIGINT) AS u FROM purchases
        WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
        UNION ALL
        SELECT user_id, event_date, CAST(coalesce(ad_revenue, 0) * 1000000 AS BIGINT) FROM ad_impressions
        WHERE user_id IS NOT NULL
    ) GROUP BY ALL
),
daily AS (
    SELECT c.experiment_id, c.variation_id, r.event_date, any_value(c.start_date) AS start_date,
           sum(r.rev_u) AS rev_u
    FROM cohort c JOIN rev r ON r.user_id = c.user_id
    WHERE r.event_date BETWEEN c.start_date AND c.end_date
    GROUP BY c.experiment_id, c.variation_id, r.event_date
),
run AS (
    SELECT d.*, sum(rev_u) OVER (PARTITION BY experiment_id, variation_id ORDER BY event_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_u
    FROM daily d
),
fin AS (SELECT r.*, s.members, s.members * 1000000 AS members_u FROM run r JOIN sizes s USING (experiment_id, variation_id))
SELECT experiment_id, variation_id, event_date, start_date AS register_date,
       CAST(event_date - start_date AS INTEGER) AS cohort_day, R4(cum_u, members_u) AS ltv,
       CAST(cum_u AS DOUBLE) / 1e6 AS total_revenue, members AS active_users
FROM fin
