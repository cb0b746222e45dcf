{windows},
att AS (
    SELECT experiment_id, user_id, variation_id, start_date, end_date FROM (
        SELECT a.experiment_id, a.user_id, a.variation_id, w.start_date, w.end_date,
               row_number() OVER (PARTITION BY a.experiment_id, a.user_id
                                  ORDER BY a.event_date, a.variation_id) AS rn
        FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
        WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
    ) WHERE rn = 1
),
firsts AS (
    SELECT user_id, CAST(min(first_visit_date) AS DATE) AS first_day
    FROM first_visits WHERE user_id IS NOT NULL GROUP BY user_id
),
users AS (
    SELECT t.*, coalesce(f.first_day BETWEEN t.start_date AND t.end_date, false) AS is_new
    FROM att t LEFT JOIN firsts f ON f.user_id = t.user_id
),
sizes AS (
    SELECT experiment_id, variation_id, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
           count(*) AS show_users, count(*) FILTER (WHERE is_new) AS new_users
    FROM users GROUP BY experiment_id, variation_id
),
spine AS (
    SELECT s.*, CAST(d.generate_series AS DATE) AS event_date
    FROM sizes s, generate_series(CAST(s.start_date AS TIMESTAMP), CAST(s.end_date AS TIMESTAMP), INTERVAL 1 DAY) d
),
shows AS (SELECT user_id, event_date, count(DISTINCT event_id) AS n FROM card_shows
          WHERE user_id IS NOT NULL AND current_page = 'home' AND tab_name = 'Explore' GROUP BY ALL),
clicks AS (SELECT user_id, event_date, count(DISTINCT event_id) AS n FROM bot_views
           WHERE user_id IS NOT NULL AND source = 'tag:Explore' GROUP BY ALL),
daily AS (
    SELECT u.experiment_id, u.variation_id, x.event_date,
           sum(x.shows) AS shows, sum(x.clicks) AS clicks,
           sum(x.shows) FILTER (WHERE u.is_new) AS new_shows, sum(x.clicks) FILTER (WHERE u.is_new) AS new_clicks
    FROM users u JOIN (
        SELECT coalesce(s.user_id, c.user_id) AS user_id, coalesce(s.event_date, c.event_date) AS event_date,
               coalesce(s.n, 0) AS shows, coalesce(c.n, 0) AS clicks
        FROM shows s FULL OUTER JOIN clicks c ON c.user_id = s.user_id AND c.event_date = s.event_date
    ) x ON x.user_id = u.user_id
    WHERE x.event_date BETWEEN u.start_date AND u.end_date
    GROUP BY ALL
),
fin AS (
    SELECT sp.experiment_id, sp.variation_id, sp.event_date, sp.show_users, sp.new_users,
           coalesce(d.shows, 0) AS shows, coalesce(d.clicks, 0) AS clicks,
           coalesce(d.new_shows, 0) AS new_shows, coalesce(d.new_clicks, 0) AS new_clicks
    FROM spine sp LEFT JOIN daily d ON d.experiment_id = sp.experiment_id
        AND d.variation_id = sp.variation_id AND d.event_date = sp.event_date
)
SELECT experiment_id, variation_id, event_date, R4(clicks, shows) AS click_rate, clicks AS total_clicks, shows AS total_shows,
       show_users, R4(shows, show_users) AS avg_shows_per_user, new_users AS new_user_show_users,
       R4(new_shows, new_users) AS avg_shows_per_new_user, R4(new_clicks, new_shows) AS click_rate_new_user
FROM fin
