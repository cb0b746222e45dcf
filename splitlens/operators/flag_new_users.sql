{windows},
daily AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
    GROUP BY a.experiment_id, a.user_id, a.event_date
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT d.experiment_id, d.user_id, d.variation_id, d.event_date,
       coalesce(f.first_day = d.event_date, false) AS is_new
FROM daily d LEFT JOIN firsts f ON f.user_id = d.user_id
