SELECT (SELECT coalesce(max(cdr_id), 0) FROM cdrs)
           + row_number() OVER (ORDER BY file_date, call_start_time, subscriber_msisdn) AS cdr_id,
       file_date, call_start_time, subscriber_msisdn
FROM {staged_cdrs}
