SELECT *, ((voice_secs + 59) // 60 * call_rate_per_minute + data_mb * data_rate_per_mb
           + sms_count * sms_rate_per_message)::DECIMAL(12, 2) AS amount
FROM (
    SELECT a.*, count(cdr_id) AS usage_records,
           coalesce(sum(voice), 0)::BIGINT AS voice_secs,
           coalesce(sum(megabytes), 0)::BIGINT AS data_mb,
           coalesce(sum(messages), 0)::BIGINT AS sms_count,
           coalesce(sum(call_cost), 0)::DECIMAL(18, 2) AS network_cost,
           count(cdr_id) - count(call_cost) AS uncosted_records
    FROM {active_accounts} AS a
    LEFT JOIN {metered_cdrs} AS c
        ON c.subscriber_msisdn = a.subscriber_msisdn AND month = '2025-06' AND in_period
    GROUP BY ALL
)
