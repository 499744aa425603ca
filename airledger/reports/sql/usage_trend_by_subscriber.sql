WITH calendar AS (
    SELECT subscriber_msisdn,
           strftime(unnest(generate_series(
               date_trunc('month', min(call_start_time)),
               (SELECT max(call_start_time) FROM cdrs),
               INTERVAL 1 MONTH
           )), '%Y-%m') AS month
    FROM cdrs
    GROUP BY subscriber_msisdn
)
SELECT *, voice_secs - lag(voice_secs) OVER by_month AS voice_change,
       data_mb - lag(data_mb) OVER by_month AS data_change,
       sms_count - lag(sms_count) OVER by_month AS sms_change
FROM (
    SELECT subscriber_msisdn, month, coalesce(sum(voice), 0)::BIGINT AS voice_secs,
           coalesce(sum(megabytes), 0)::BIGINT AS data_mb,
           coalesce(sum(messages), 0)::BIGINT AS sms_count
    FROM calendar LEFT JOIN {metered_cdrs} USING (subscriber_msisdn, month)
    GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY subscriber_msisdn ORDER BY month)
