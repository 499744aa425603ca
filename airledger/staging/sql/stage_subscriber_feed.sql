SELECT o.record_no, o.file_date, o.msisdn, o.outcome, s.* EXCLUDE (line, file_date, msisdn)
FROM {subscriber_outcomes} AS o LEFT JOIN {staged_subscribers} AS s ON s.line = o.line
