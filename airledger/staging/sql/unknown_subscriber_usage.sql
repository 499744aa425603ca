SELECT file_date, subscriber_msisdn,
       CASE
           WHEN EXISTS (
               FROM subscriber_feed AS f
               WHERE f.file_date = o.file_date AND f.msisdn = o.subscriber_msisdn
           ) THEN 'NOT_ACCEPTED'
           WHEN subscriber_msisdn IN (SELECT s.msisdn FROM subscribers AS s) THEN 'NOT_IN_FILE'
           ELSE 'UNKNOWN'
       END AS cause,
       records, total_cost
FROM (
    SELECT file_date, subscriber_msisdn, count(*) AS records,
           coalesce(sum(round(try_cast(call_cost AS DECIMAL(38, 18)), 2)), 0)::DECIMAL(30, 2)
               AS total_cost
    FROM {cdr_outcomes}
    WHERE outcome = 'UNKNOWN_SUBSCRIBER'
    GROUP BY ALL
) AS o
