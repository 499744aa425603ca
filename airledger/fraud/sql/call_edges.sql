-- Who called whom among the subscribers, and how often.
SELECT a.subscriber_id AS src, b.subscriber_id AS dst, count(*) AS weight
FROM cdrs
JOIN subscribers AS a ON a.msisdn = subscriber_msisdn
JOIN subscribers AS b ON b.msisdn = destination_number
WHERE call_direction = 'OUTBOUND' AND a.subscriber_id <> b.subscriber_id
GROUP BY ALL
