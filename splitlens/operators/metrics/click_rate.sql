{windows},
att AS (
    SELECT experiment_id, user_id, event_date, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.event_date, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id, a.event_date
                                  ORDER BY a.timestamp_assigned, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL AND a.timestamp_assigned IS NOT NULL
          AND a.event_date BETWEEN w.start_date AND w.end_date
    ) WHERE rn = 1
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
),
shows AS (SELECT user_id, event_date, count(DISTINCT event_id) AS n FROM card_shows
          WHERE user_id IS NOT NULL GROUP BY ALL),
clicks AS (SELECT user_id, event_date, count(DISTINCT event_id) AS n FROM bot_views
           WHERE user_id IS NOT NULL GROUP BY ALL),
agg AS (
    SELECT t.experiment_id, t.variation_id, t.event_date,
           sum(s.n) AS shows, sum(coalesce(c.n, 0)) AS clicks,
           sum(CASE WHEN f.first_day BETWEEN t.start_date AND t.end_date THEN s.n ELSE 0 END) AS new_shows,
           sum(CASE WHEN f.first_day BETWEEN t.start_date AND t.end_date THEN coalesce(c.n, 0) ELSE 0 END) AS new_clicks
    FROM att t JOIN shows s ON s.user_id = t.user_id AND s.event_date = t.event_date
    LEFT JOIN clicks c ON c.user_id = t.user_id AND c.event_date = t.event_date
    LEFT JOIN firsts f ON f.user_id = t.user_id
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, R4(clicks, shows) AS click_ratio,
       clicks AS clicked_events, shows AS showed_events, new_shows AS new_showed_events,
       new_clicks AS new_clicked_events, R4(new_clicks, new_shows) AS new_user_click_ratio
FROM agg
