SELECT subscriber_msisdn, call_start_time::DATE AS usage_date, call_type, count(*) AS records,
       coalesce(sum(call_duration_sec), 0)::BIGINT AS total_secs,
       coalesce(sum(call_cost), 0)::DECIMAL(18, 2) AS total_cost,
       CASE count(*) FILTER (created_at >= TIMESTAMP '2025-06-24')
           WHEN 0 THEN 'KEPT' WHEN count(*) THEN 'INSERTED' ELSE 'UPDATED'
       END AS refresh_action
FROM cdrs
GROUP BY subscriber_msisdn, usage_date, call_type
