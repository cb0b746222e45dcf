{windows},
expo AS (
    SELECT DISTINCT a.experiment_id, a.user_id, a.variation_id, a.event_date, w.start_date
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
),
new_days AS (
    SELECT DISTINCT user_id, CAST(first_visit_date AS DATE) AS d
    FROM first_visits WHERE user_id IS NOT NULL AND first_visit_date IS NOT NULL
),
payers AS (
    SELECT DISTINCT user_id, event_date FROM purchases
    WHERE user_id IS NOT NULL AND type IN ('subscription', 'currency')
),
agg AS (
    SELECT e.experiment_id, e.variation_id, e.event_date, count(*) AS dnu,
           count(p.user_id) FILTER (WHERE e.event_date <= e.start_date + 3) AS pay_user_day1
    FROM expo e
    JOIN new_days n ON n.user_id = e.user_id AND n.d = e.event_date
    LEFT JOIN payers p ON p.user_id = e.user_id AND p.event_date = e.event_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R4(pay_user_day1, dnu) AS pay_rate_day1,
       pay_user_day1, dnu
FROM agg
