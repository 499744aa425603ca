-- Every subscriber's minutes, megabytes and messages in June, its last day included.
SELECT subscriber_id, (coalesce(sum(voice), 0)::BIGINT + 59) // 60 AS voice_minutes,
       coalesce(sum(megabytes), 0)::BIGINT AS data_mb,
       coalesce(sum(messages), 0)::BIGINT AS sms_count
FROM subscribers LEFT JOIN {metered_cdrs} ON subscriber_msisdn = msisdn AND month = '2025-06'
GROUP BY subscriber_id
