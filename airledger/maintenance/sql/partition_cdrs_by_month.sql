SELECT strftime(call_start_time, '%Y-%m') AS call_month, count(*) AS records,
       count(DISTINCT subscriber_msisdn) AS subscribers,
       min(call_start_time) AS first_start, max(call_start_time) AS last_start,
       coalesce(sum(call_duration_sec), 0)::BIGINT AS total_secs,
       coalesce(sum(call_cost), 0)::DECIMAL(18, 2) AS total_cost
FROM cdrs
GROUP BY ALL
