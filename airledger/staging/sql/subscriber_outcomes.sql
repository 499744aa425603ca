SELECT *,
       CASE
           WHEN NOT readable THEN 'UNREADABLE'
           WHEN record_no > min(record_no) OVER (PARTITION BY file_date, msisdn, readable)
               THEN 'REPEAT'
           WHEN NOT regexp_full_match(msisdn, '\+27\d{9}') THEN 'BAD_MSISDN'
           WHEN status NOT IN ('ACTIVE', 'SUSPENDED', 'INACTIVE') THEN 'BAD_STATUS'
           WHEN NOT regexp_full_match(
               email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'BAD_EMAIL'
           WHEN first_name IS NULL OR last_name IS NULL THEN 'MISSING_NAME'
           ELSE 'STAGED'
       END AS outcome
FROM {read_lines}
WHERE feed = 'subscriber_feed'
