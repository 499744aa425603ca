-- The usage records with what each adds to a bill, and whether its month's bill includes it.
SELECT *, strftime(call_start_time, '%Y-%m') AS month,
       call_start_time <= last_day(call_start_time)::TIMESTAMP AS in_period,
       if(call_type = 'VOICE', coalesce(call_duration_sec, 0), 0) AS voice,
       if(call_type = 'DATA', coalesce(call_duration_sec, 0), 0) AS megabytes,
       if(call_type = 'SMS', 1, 0) AS messages
FROM cdrs
