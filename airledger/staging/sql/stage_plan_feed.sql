SELECT o.file_date, o.subscriber_msisdn, o.outcome, s.* EXCLUDE (line, file_date, subscriber_msisdn)
FROM {enrolment_outcomes} AS o LEFT JOIN {staged_enrolments} AS s ON s.line = o.line
