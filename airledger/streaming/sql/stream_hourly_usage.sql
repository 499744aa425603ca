SELECT date_trunc('hour', call_start_time) AS hour_start, call_type,
       count(*) FILTER (NOT late) AS records,
       coalesce(sum(call_duration_sec) FILTER (NOT late), 0)::BIGINT AS total_secs,
       coalesce(sum(call_cost) FILTER (NOT late), 0)::DECIMAL(18, 2) AS total_cost,
       count(*) FILTER (late) AS late_records
FROM (SELECT *, coalesce(created_at > call_start_time + INTERVAL 48 HOUR, false) AS late FROM cdrs)
GROUP BY hour_start, call_type
