{windows},
att AS (
    SELECT a.experiment_id, a.user_id, a.event_date, min(a.variation_id) AS variation_id
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
    GROUP BY ALL
),
starts AS (
    SELECT DISTINCT user_id, order_id, CAST(sub_date AS DATE) AS d FROM store_notices
    WHERE (store = 'apple' AND notification_type IN ('SUBSCRIBED', 'DID_RENEW'))
       OR (store = 'google' AND notification_type IN ('4', '2'))
),
cancels AS (
    SELECT DISTINCT user_id, order_id, CAST(sub_date AS DATE) AS d FROM store_notices
    WHERE (store = 'apple' AND notification_type = 'DID_CHANGE_RENEWAL_STATUS')
       OR (store = 'google' AND notification_type = '3')
),
starters AS (
    SELECT s.user_id, s.d, bool_or(c.user_id IS NOT NULL) AS cancelled
    FROM starts s LEFT JOIN cancels c ON c.user_id = s.user_id AND c.order_id = s.order_id
        AND c.d BETWEEN s.d AND s.d + INTERVAL 3 DAY
    GROUP BY s.user_id, s.d
),
geo AS (
    SELECT DISTINCT user_id, active_date AS d, country FROM active_users
    WHERE user_id IS NOT NULL AND country IS NOT NULL
),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date, g.country,
           count(DISTINCT t.user_id) FILTER (WHERE s.cancelled) AS unsub_in3d,
           count(DISTINCT t.user_id) AS total_subs
    FROM att t JOIN starters s ON s.user_id = t.user_id AND s.d = t.event_date
    JOIN geo g ON g.user_id = t.user_id AND g.d = t.event_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, country, R4(unsub_in3d, total_subs) AS unsub_rate_day3,
       unsub_in3d, total_subs
FROM agg
