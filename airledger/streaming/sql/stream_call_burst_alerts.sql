SELECT subscriber_msisdn,
       time_bucket(INTERVAL 30 MINUTE, call_start_time) - to_minutes(back) AS window_start,
       count(DISTINCT destination_number) AS destinations, count(*) AS calls,
       count(*) FILTER (destination_number LIKE '+%' AND destination_number NOT LIKE '+27%')
           AS foreign_calls
FROM (SELECT *, unnest([0, 30]) AS back FROM cdrs)
WHERE call_type = 'VOICE' AND call_direction = 'OUTBOUND' AND destination_number IS NOT NULL
GROUP BY subscriber_msisdn, window_start
HAVING destinations >= 6
