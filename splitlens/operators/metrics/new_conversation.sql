{windows},
expo AS (
    SELECT DISTINCT a.experiment_id, a.user_id, a.variation_id, a.event_date
    FROM assignments a JOIN windows w ON a.experiment_id = w.experiment_id
    WHERE a.user_id IS NOT NULL AND a.variation_id IS NOT NULL
      AND a.event_date BETWEEN w.start_date AND w.end_date
),
agg AS (
    SELECT x.experiment_id, x.variation_id, x.event_date, count(DISTINCT c.conversation_id) AS n,
           count(DISTINCT c.user_id) AS users
    FROM expo x JOIN chat_sends c ON c.user_id = x.user_id AND c.event_date = x.event_date
    GROUP BY ALL
)
SELECT experiment_id, variation_id, event_date, n AS total_new_conversation,
       users AS unique_new_conversation_users, coalesce(R4(n, users), 0.0) AS new_conversation_ratio
FROM agg
