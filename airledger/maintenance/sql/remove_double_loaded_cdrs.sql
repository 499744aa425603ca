SELECT cdr_id, first(cdr_id) OVER copies AS kept_cdr_id, subscriber_msisdn,
       content IS DISTINCT FROM first(content) OVER copies AS differs
FROM (
    SELECT *, (call_duration_sec, destination_number, call_cost, call_direction) AS content
    FROM cdrs
)
WINDOW copies AS (
    PARTITION BY subscriber_msisdn, call_type, call_start_time, call_end_time ORDER BY cdr_id
)
QUALIFY cdr_id > kept_cdr_id
