SELECT l.*,
       CASE
           WHEN NOT readable THEN 'UNREADABLE'
           WHEN s.msisdn IS NULL THEN 'UNKNOWN_SUBSCRIBER'
           ELSE coalesce(fault, 'STAGED')
       END AS outcome
FROM {read_lines} AS l
LEFT JOIN {cdr_faults} AS f ON f.line = l.line
LEFT JOIN {staged_subscribers} AS s ON s.file_date = l.file_date AND s.msisdn = l.subscriber_msisdn
WHERE feed = 'cdr_feed'
