-- The job also gives the duration and cost of one of the earliest copies.
SELECT subscriber_msisdn, call_type, call_start_time, call_end_time,
       min(file_date) AS file_date, count(*) AS copies
FROM {staged_cdrs} AS s
ANTI JOIN cdrs AS c
    ON c.subscriber_msisdn = s.subscriber_msisdn AND c.call_start_time = s.call_start_time
   AND c.call_type IS NOT DISTINCT FROM s.call_type
   AND c.call_end_time IS NOT DISTINCT FROM s.call_end_time
WHERE coalesce(call_cost, 0) >= 0
GROUP BY ALL
