SELECT subscriber_id, msisdn AS subscriber_msisdn, status, count(cdr_id) AS usage_records,
       coalesce(sum(voice), 0)::BIGINT AS voice_secs,
       coalesce(sum(megabytes), 0)::BIGINT AS data_mb,
       coalesce(sum(messages), 0)::BIGINT AS sms_count,
       (voice_secs + 59) // 60 AS billed_minutes
FROM subscribers
LEFT JOIN {metered_cdrs} AS c ON c.subscriber_msisdn = msisdn AND month = '2025-06' AND in_period
GROUP BY subscriber_id, msisdn, status
