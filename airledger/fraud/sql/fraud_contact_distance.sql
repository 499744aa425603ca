WITH RECURSIVE contacts AS (
    SELECT src, dst FROM {call_edges} UNION SELECT dst, src FROM {call_edges}
), reached(subscriber_id, hops, nearest_flagged_id) USING KEY (subscriber_id) AS (
    SELECT DISTINCT subscriber_id, 0, subscriber_id
    FROM notifications
    WHERE notification_type = 'Fraud alert'
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_flagged_id)
    FROM reached JOIN contacts ON src = subscriber_id
    WHERE dst NOT IN (SELECT subscriber_id FROM recurring.reached)
    GROUP BY dst
)
SELECT subscriber_id, hops, nearest_flagged_id
FROM subscribers LEFT JOIN reached USING (subscriber_id)
