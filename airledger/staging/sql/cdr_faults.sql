-- The usage lines that break a business rule of their own, with the first such rule.
SELECT line,
       CASE
           WHEN call_start_time IS NULL THEN 'MISSING_START'
           WHEN call_type NOT IN ('VOICE', 'SMS', 'DATA') THEN 'BAD_TYPE'
           WHEN try_cast(call_duration_sec AS DECIMAL(38, 18)) < 0 THEN 'NEGATIVE_DURATION'
           WHEN call_direction NOT IN ('INBOUND', 'OUTBOUND') THEN 'BAD_DIRECTION'
           WHEN try_cast(call_end_time AS TIMESTAMP) <= try_cast(call_start_time AS TIMESTAMP)
               THEN 'BAD_TIMES'
           WHEN round(try_cast(call_duration_sec AS DECIMAL(38, 18))) > 99999
             OR abs(round(try_cast(call_cost AS DECIMAL(38, 18)), 2)) >= 100000000 THEN 'OVERFLOW'
       END AS fault
FROM {feed_lines}
WHERE feed = 'cdr_feed' AND fault IS NOT NULL
