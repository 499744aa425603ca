WITH retried AS (
    SELECT subscriber_msisdn, call_type, file_date,
           try_cast(call_start_time AS TIMESTAMP) AS call_start_time,
           try_cast(call_end_time AS TIMESTAMP) AS call_end_time
    FROM {cdr_outcomes}
    WHERE outcome = 'UNKNOWN_SUBSCRIBER'
      AND subscriber_msisdn IN (SELECT s.msisdn FROM subscribers AS s)
      AND line NOT IN (SELECT line FROM {cdr_faults})
      AND coalesce(round(try_cast(call_cost AS DECIMAL(38, 18)), 2), 0) >= 0
)
SELECT subscriber_msisdn, call_type, call_start_time, call_end_time,
       min(file_date) AS file_date, count(*) AS copies
FROM retried AS r
ANTI JOIN cdrs AS c
    ON c.subscriber_msisdn = r.subscriber_msisdn AND c.call_start_time = r.call_start_time
   AND c.call_type IS NOT DISTINCT FROM r.call_type
   AND c.call_end_time IS NOT DISTINCT FROM r.call_end_time
GROUP BY ALL
