SELECT o.record_no, o.file_date, o.outcome, s.* EXCLUDE (line, file_date)
FROM {tariff_outcomes} AS o LEFT JOIN {staged_tariffs} AS s ON s.line = o.line
