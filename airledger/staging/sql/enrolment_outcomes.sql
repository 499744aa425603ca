SELECT l.*,
       CASE
           WHEN NOT readable THEN 'UNREADABLE'
           WHEN s.msisdn IS NULL THEN 'UNKNOWN_SUBSCRIBER'
           WHEN plan_start_date IS NULL THEN 'MISSING_START'
           WHEN plan_end_date <= plan_start_date THEN 'BAD_DATES'
           WHEN NOT regexp_full_match(l.plan_id, '\d{1,18}') THEN 'BAD_PLAN_ID'
           WHEN t.plan_id IS NULL THEN 'UNKNOWN_PLAN'
           ELSE 'STAGED'
       END AS outcome
FROM {read_lines} AS l
LEFT JOIN {staged_subscribers} AS s ON s.file_date = l.file_date AND s.msisdn = l.subscriber_msisdn
LEFT JOIN {staged_tariffs} AS t
    ON t.file_date = l.file_date AND t.plan_id = try_cast(l.plan_id AS BIGINT)
WHERE feed = 'plan_feed'
