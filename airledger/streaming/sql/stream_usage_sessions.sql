WITH marked AS (
    SELECT *, call_start_time > INTERVAL 30 MINUTE + lag(call_start_time) OVER (
               PARTITION BY subscriber_msisdn ORDER BY call_start_time, cdr_id
           ) AS opens
    FROM {metered_cdrs}
    WHERE call_type = 'DATA'
)
SELECT subscriber_msisdn, min(call_start_time) AS first_start, max(call_start_time) AS last_start,
       count(*) AS records, sum(megabytes)::BIGINT AS data_mb
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY subscriber_msisdn ORDER BY call_start_time, cdr_id
           ) AS session_no
    FROM marked
)
GROUP BY subscriber_msisdn, session_no
