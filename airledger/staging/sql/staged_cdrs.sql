SELECT line, file_date, subscriber_msisdn, call_type,
       try_cast(call_start_time AS TIMESTAMP) AS call_start_time,
       try_cast(call_end_time AS TIMESTAMP) AS call_end_time,
       try_cast(round(try_cast(call_duration_sec AS DECIMAL(38, 18))) AS INTEGER)
           AS call_duration_sec,
       destination_number,
       try_cast(round(try_cast(call_cost AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS call_cost,
       call_direction, source_file_name
FROM {cdr_outcomes}
WHERE outcome = 'STAGED'
