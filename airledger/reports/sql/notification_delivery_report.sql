SELECT if(depth >= 1, coalesce(strftime(sent_date, '%Y-%m'), 'UNKNOWN'), 'ALL') AS month,
       if(depth >= 2, coalesce(notification_type, 'UNKNOWN'), 'ALL') AS notification_type,
       if(depth >= 3, coalesce(channel, 'UNKNOWN'), 'ALL') AS channel,
       count(*) AS notices, count(DISTINCT subscriber_id) AS recipients,
       count(*) FILTER (status = 'READ') AS read_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       failed_count / nullif(count(status), 0) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM notifications)
GROUP BY 1, 2, 3
