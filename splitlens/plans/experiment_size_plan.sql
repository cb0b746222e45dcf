WITH last AS (SELECT max(active_date) AS d FROM active_users),
periods AS (SELECT CAST(w AS INTEGER) AS weeks, d - CAST(7 * w - 1 AS INTEGER) AS s, d AS e FROM last, range(1, 9) t(w)),
people AS (SELECT DISTINCT weeks, user_id FROM periods JOIN active_users ON active_date BETWEEN s AND e WHERE user_id <> ''),
facts AS (
    SELECT weeks, user_id, 'active_days' AS measure, CAST(count(DISTINCT active_date) AS DOUBLE) AS x FROM periods JOIN active_users ON active_date BETWEEN s AND e GROUP BY ALL
    UNION ALL SELECT weeks, user_id, 'minutes', coalesce(sum(duration), 0) / 60000 FROM periods JOIN sessions ON event_date BETWEEN s AND e GROUP BY ALL
    UNION ALL SELECT weeks, user_id, 'messages', count(DISTINCT event_id) FROM periods JOIN chat_sends ON event_date BETWEEN s AND e GROUP BY ALL
    UNION ALL SELECT weeks, user_id, 'payer', 1 FROM periods JOIN purchases ON event_date BETWEEN s AND e WHERE type IN ('subscription', 'currency') GROUP BY ALL
    UNION ALL SELECT weeks, user_id, 'revenue', sum(r) FROM periods JOIN (
        SELECT user_id, event_date, revenue AS r FROM purchases WHERE type IN ('subscription', 'currency')
        UNION ALL SELECT user_id, event_date, ad_revenue FROM ad_impressions) ON event_date BETWEEN s AND e GROUP BY ALL),
filled AS (
    SELECT p.weeks, m.measure, coalesce(f.x, 0) AS x
    FROM people p CROSS JOIN (SELECT unnest(['active_days', 'minutes', 'messages', 'payer', 'revenue']) AS measure) m
    LEFT JOIN facts f ON f.weeks = p.weeks AND f.user_id = p.user_id AND f.measure = m.measure)
SELECT weeks, measure, count(*) AS users, avg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN avg(x) <> 0 AND count(*) > 1 THEN 2.801585 * stddev_samp(x) * sqrt(4.0 / count(*)) / abs(avg(x)) END AS detectable_change
FROM filled GROUP BY weeks, measure
