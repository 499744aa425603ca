WITH calls AS (
    SELECT min(cdr_id) AS cdr_id, subscriber_msisdn, call_start_time, call_end_time
    FROM cdrs
    WHERE call_type = 'VOICE' AND call_direction = 'OUTBOUND' AND call_end_time > call_start_time
    GROUP BY ALL
)
SELECT c.cdr_id, c.subscriber_msisdn, c.call_start_time, count(*) AS running_calls,
       date_sub('second', c.call_start_time, least(c.call_end_time, max(e.call_end_time)))
           AS overlap_secs
FROM calls AS c
JOIN calls AS e
    ON e.subscriber_msisdn = c.subscriber_msisdn AND e.call_end_time > c.call_start_time
   AND (e.call_start_time, e.cdr_id) < (c.call_start_time, c.cdr_id)
GROUP BY c.cdr_id, c.subscriber_msisdn, c.call_start_time, c.call_end_time
