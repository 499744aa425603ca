SELECT o.file_date, o.subscriber_msisdn, o.outcome, s.* EXCLUDE (line, file_date, subscriber_msisdn)
FROM {cdr_outcomes} AS o LEFT JOIN {staged_cdrs} AS s ON s.line = o.line
